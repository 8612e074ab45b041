"""A persisted statistics table that is updated incrementally with late-arriving ticks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpane import schemas
from tickpane.functions.times import bucket_number
from tickpane.operators.messages import STATS_KEY
from tickpane.operators.moving_stats import compute_moving_stats
from tickpane.operators.repair import merge_late_stats
from tickpane.operators.ticks import filter_complete_ticks
from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import write_parquet
from tickpane.sources.scratch import materialise
from tickpane.sources.segments import BatchId
from tickpane.sources.tables import Table
from tickpane.windows import HOUR, STANDARD_WINDOWS, Windows, format_duration

_SCHEMA = f"{schemas.WINDOW_STATS_SCHEMA}, n_late BIGINT"


class RepairableStats:
    """A merge-on-read table of moving statistics at ``path``, with an internal history of processed tick IDs.

    Each repair writes only the corrected windows, as one commit in the history. :meth:`read` merges these with the
    base table, and :meth:`compact` writes them into it, which makes them visible to any Parquet reader.
    """

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = STANDARD_WINDOWS
    ) -> None:
        self._spark = spark
        self._path = path
        self._windows = windows
        self._table = Table(spark, path, _SCHEMA)
        self._files = FileSystem(spark, path)
        self._settings = (
            f"{','.join(windows.labels)} every {format_duration(windows.slide)}"
        )

    def rebuild(self, ticks_df: DataFrame) -> None:
        """Overwrite the table with statistics computed from ``ticks_df`` and start a new history."""
        history_id = uuid.uuid4().hex
        write_parquet(
            filter_complete_ticks(ticks_df).select("tick_id"),
            f"{self._path}/_history/{history_id}/step-0/ticks",
        )
        self._files.publish_text(f"_history/{history_id}/settings", self._settings)
        stats_df = compute_moving_stats(ticks_df, self._windows).withColumn(
            "n_late", F.lit(0).cast("long")
        )
        self._table.replace(stats_df, BatchId(history_id, 0))

    def merge_late(self, ticks_df: DataFrame) -> None:
        """Merge ticks into their windows, skipping IDs that were already processed. Other windows are unchanged."""
        history_id, _, n_commits = self._state()
        processed_ids_df = self._steps(
            history_id, range(n_commits), "ticks", "tick_id BIGINT"
        )
        new_ticks_df = materialise(
            filter_complete_ticks(ticks_df)
            .join(processed_ids_df, "tick_id", "anti")
            .dropDuplicates(["tick_id"]),
            "late-ticks",
        )
        if new_ticks_df.isEmpty():
            return
        hour_bounds = [
            bucket_number(time, HOUR)
            for time in (F.col("event_time") - self._windows.longest, "event_time")
        ]
        affected_hours_df = materialise(
            new_ticks_df.select(
                "symbol", F.explode(F.sequence(*hour_bounds)).alias("hour")
            ).distinct(),
            "touched-hours",
        )
        stored_df = self.read().withColumn("hour", bucket_number("window_start", HOUR))
        candidates_df = stored_df.join(affected_hours_df, ["hour", "symbol"], "semi")

        staging_dir = f"_history/{history_id}/draft-{uuid.uuid4().hex}"
        write_parquet(
            merge_late_stats(
                candidates_df, compute_moving_stats(new_ticks_df, self._windows)
            ),
            f"{self._path}/{staging_dir}/windows",
        )
        write_parquet(
            new_ticks_df.select("tick_id"), f"{self._path}/{staging_dir}/ticks"
        )
        self._files.move(staging_dir, f"_history/{history_id}/step-{n_commits}")

    def compact(self) -> None:
        """Rewrite the base table with all corrections applied."""
        history_id, _, n_commits = self._state()
        self._table.replace(self.read(), BatchId(history_id, n_commits - 1))

    def corrections(self) -> DataFrame:
        """Return the latest version of each window corrected since the last compaction."""
        history_id, last_compacted, n_commits = self._state()
        pending_commits = range(last_compacted + 1, n_commits)
        versions_df = self._steps(history_id, pending_commits, "windows", _SCHEMA)
        if len(pending_commits) <= 1:
            return versions_df
        version_rank = F.row_number().over(
            Window.partitionBy(*STATS_KEY).orderBy(F.desc("n_late"))
        )
        return (
            versions_df.withColumn("age", version_rank)
            .filter(F.col("age") == 1)
            .drop("age")
        )

    def read(self) -> DataFrame:
        """Return one row per window, with its statistics and ``n_late``, the number of ticks added by repairs."""
        corrections_df = self.corrections()
        base_df = self._table.read()
        return (
            base_df.join(corrections_df, list(STATS_KEY), "anti")
            .select(base_df.columns)
            .unionByName(corrections_df)
        )

    def _state(self) -> tuple[str, int, int]:
        """Return the table's history ID, the last compacted commit, and the number of commits."""
        for history_id, last_compacted in self._table.applied().items():
            settings_path = f"_history/{history_id}/settings"
            if (
                self._files.exists(settings_path)
                and self._files.read_text(settings_path) == self._settings
            ):
                return (
                    history_id,
                    last_compacted,
                    len(self._files.matches(f"_history/{history_id}/step-*")),
                )
        raise ValueError(
            f"{self._path} holds no backfill of the windows {self._settings}"
        )

    def _steps(
        self, history_id: str, commits: range, subdir: str, schema: str
    ) -> DataFrame:
        paths = [
            f"{self._path}/_history/{history_id}/step-{commit}/{subdir}"
            for commit in commits
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else self._table.read().limit(0)
        )
