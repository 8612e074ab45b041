"""Helpers for replaying a recorded feed through streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import write_parquet
from tickpane.sources.scratch import create_scratch_dir
from tickpane.sources.tables import Table
from tickpane.sources.topics import FolderTopic
from tickpane.streaming.runtime import TRIGGER_INTERVAL, Mode, TemporaryRun

# Split point of a recorded feed: restart checks stop here, and models train on the data before it.
DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


class ReplayWorkspace:
    """A new scratch directory for one streaming job, with its ``output`` path and ``run`` settings."""

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        mode: Mode = Mode.CATCH_UP,
        interval: timedelta = TRIGGER_INTERVAL,
    ) -> None:
        self._spark = spark
        self.folder = create_scratch_dir(spark, job_name)
        self.output = f"{self.folder}/output"
        self.run = TemporaryRun(f"{self.folder}/checkpoint", mode, interval)

    def topic(self, name: str) -> FolderTopic:
        """Create a topic in the scratch directory."""
        return FolderTopic.create(self._spark, f"{self.folder}/{name}")

    def result(self, schema: str) -> DataFrame:
        """Read the table at ``output``, returning an empty DataFrame if the job has written nothing."""
        return Table(self._spark, self.output, schema).read()

    def inbox(self) -> str:
        """Return the landing directory for :meth:`deliveries`, creating it empty if it does not exist."""
        FileSystem(self._spark, self.folder).ensure_folder("inbox")
        return f"{self.folder}/inbox"

    def deliveries(self, df: DataFrame, batch_id_col: Column) -> Iterator[int]:
        """Deliver ``df`` to the inbox in one atomic batch per ``batch_id_col`` value, yielding each id once it lands."""
        fs = FileSystem(self._spark, self.folder)
        # Salt each batch across files: a single file would be read by one task, as would the messages derived from it.
        salt = F.pmod(F.hash(*df.columns), self._spark.sparkContext.defaultParallelism)
        salted = df.withColumns({"delivery": batch_id_col, "lane": salt}).hint(
            "rebalance", "delivery", "lane"
        )
        write_parquet(salted.drop("lane"), f"{self.folder}/underway", ["delivery"])
        for batch_id in sorted(
            int(name.rpartition("=")[2]) for name in fs.matches("underway/delivery=*")
        ):
            fs.move(f"underway/delivery={batch_id}", f"inbox/{batch_id}")
            yield batch_id

    def in_two_deliveries(
        self, cutoff: datetime, *source_topics: FolderTopic
    ) -> Iterator[list[FolderTopic]]:
        """Yield copies of the topics twice: with the messages that arrived before ``cutoff``, then with the rest added."""
        inboxes = [self.topic(f"inbox-{index}") for index in range(len(source_topics))]
        is_before_cutoff = F.col("arrived_at") < F.lit(cutoff)
        for batch_name, condition in (
            ("early", is_before_cutoff),
            ("rest", ~is_before_cutoff),
        ):
            for source, inbox in zip(source_topics, inboxes):
                write_parquet(
                    source.read().filter(condition), f"{inbox.path}/{batch_name}"
                )
            yield inboxes
