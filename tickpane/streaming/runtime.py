"""Runtime for streaming jobs: checkpoints, triggers and end-of-input handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickpane.functions.bodies import expand_struct
from tickpane.functions.times import format_interval
from tickpane.session import (
    SHUFFLE_PARTITIONS,
    settings,
    get_shuffle_partitions,
    filter_unset_configs,
)
from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import PARQUET_TIMESTAMP_CONF
from tickpane.sources.segments import BatchId
from tickpane.sources.topics import Start, Topic
from tickpane.windows import SECOND

TRIGGER_INTERVAL = 10 * SECOND
# In epoch microseconds: later than any real timestamp, yet far from overflowing.
_MAX_TIMESTAMP = 2**62
# A backlog can grow join or deduplication state beyond the executors' heap memory.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Protecting a checkpoint against corruption and concurrent writers multiplies the file operations per batch.
_NO_CHECKPOINT_CHECKSUM_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class Mode(Enum):
    """``LIVE`` runs until stopped. ``CATCH_UP`` processes all available data and stops, ready to resume.

    ``DRAIN`` also signals end of input, which flushes all state waiting on a watermark.
    A drained checkpoint cannot be resumed.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


@dataclass(frozen=True)
class Run:
    """A single run of a job. A later run with the same ``checkpoint`` resumes where this one stopped.

    Starting a live run returns immediately; the other modes block until the job finishes.
    """

    checkpoint: str
    mode: Mode = Mode.LIVE
    interval: timedelta = TRIGGER_INTERVAL
    temporary = False

    def stage(self, name: str) -> Run:
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def subscribe(self, topic: Topic, name: str, start: Start | None) -> Topic:
        """Subscribe to ``topic`` as input ``name`` from ``start``. A resumed job keeps its original starting offset."""
        return topic.starting_at(start, f"{self.checkpoint}/start/{name}")

    def end_input(self, spark: SparkSession) -> None:
        """Signal end of input. A live job then flushes its pending state, as in ``DRAIN`` mode."""
        fs = FileSystem(spark, self.checkpoint)
        if not fs.exists("end/marker"):
            fs.publish_text("end/marker", "end of input")

    def with_end_marker(self, stream: DataFrame, time_column: str) -> DataFrame:
        """Union ``stream`` with a sentinel row, emitted on drain, that is null except for a far-future timestamp."""
        fs = FileSystem(stream.sparkSession, self.checkpoint)
        fs.ensure_folder("end")
        if self.mode is Mode.DRAIN:
            self.end_input(stream.sparkSession)
        elif fs.exists("end/marker"):
            raise ValueError(
                f"the job at {self.checkpoint} was drained and would treat all new input as late"
            )
        marker = stream.sparkSession.readStream.text(f"{self.checkpoint}/end")
        return stream.unionByName(
            marker.select(F.timestamp_micros(F.lit(_MAX_TIMESTAMP)).alias(time_column)),
            allowMissingColumns=True,
        )

    def watermarked(
        self, stream: DataFrame, time_column: Column | str, lateness: timedelta
    ) -> DataFrame:
        """Drop rows with a null ``time_column`` and apply a watermark with a delay of ``lateness``.

        Every remaining row counts towards the watermark, even if it is filtered out downstream. The watermark
        is on the added ``clock`` column, which stateful operators must include in their keys. It is
        ``time_column`` clamped to just after the Unix epoch, because Spark would drop earlier timestamps as
        late even from a new job's backlog.
        """
        clamped_time = F.when(
            F.isnotnull(time_column),
            F.timestamp_micros(F.greatest(F.unix_micros(time_column), F.lit(1))),
        )
        stream_with_marker = self.with_end_marker(
            stream.withColumn("clock", clamped_time), "clock"
        )
        return (
            stream_with_marker.withWatermark("clock", format_interval(lateness))
            .filter(F.unix_micros("clock") != _MAX_TIMESTAMP)
            .select("clock", expand_struct(F.struct(*stream.columns)))
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, BatchId], None],
        output_mode: str = "append",
        allow_empty_batches: bool = True,
    ) -> StreamingQuery:
        """Start passing micro-batches to ``write_batch``. After a failure, the last one is replayed with the same ID.

        Without ``allow_empty_batches``, a watermark advance takes effect only when new input arrives.
        """

        def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, BatchId(query_id, batch_number))

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            write_with_batch_id
        )
        return self._start(stream.sparkSession, writer, allow_empty_batches)

    def append_to(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start appending each row exactly once to the Parquet table at ``path``."""
        writer = (
            stream.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(stream.sparkSession, writer)

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        allow_empty_batches: bool = True,
    ) -> StreamingQuery:
        is_live = self.mode is Mode.LIVE
        trigger = (
            {"processingTime": format_interval(self.interval)}
            if is_live
            else {"availableNow": True}
        )
        defaults = _ROCKSDB_STATE_STORE_CONF | PARQUET_TIMESTAMP_CONF
        n_partitions = get_shuffle_partitions(spark)
        if not allow_empty_batches:
            defaults |= _NO_EMPTY_BATCHES_CONF
        if self.temporary:
            defaults |= _NO_CHECKPOINT_CHECKSUM_CONF
        if self.temporary and is_live:
            n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
        with settings(
            spark,
            filter_unset_configs(spark, defaults)
            | {SHUFFLE_PARTITIONS: str(n_partitions)},
        ):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.checkpoint}/query")
                .start()
            )
        if not is_live:
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query


class TemporaryRun(Run):
    """A run whose checkpoint is private to the application and does not outlive it.

    It needs no checkpoint checksums. In live mode, shuffle partitions are capped at the current core count,
    because every batch loads and commits the state of every partition.
    """

    temporary = True


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop live queries when the block exits, even on an exception."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_trigger(query: StreamingQuery) -> None:
    """Wait until a live query has finished a trigger that began after this call."""
    now = (
        datetime.now(timezone.utc)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    while (progress := query.lastProgress) is None or progress.timestamp <= now:
        if query.awaitTermination(0.1):
            return


def await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait until one of a job's live queries terminates or fails, and then stop the others."""
    with running(queries):
        while not any(query.awaitTermination(1) for query in queries):
            pass
