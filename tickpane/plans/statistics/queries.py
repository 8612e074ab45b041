"""Queries for moving averages, standard deviations and robust statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.operators import moving_stats, quantiles, repair, robust
from tickpane.operators.messages import STATS_VALUES, decode_ticks, get_latest_stats
from tickpane.operators.moving_stats import WINDOW_KEY
from tickpane.plans.replay import DEFAULT_CUTOFF, ReplayWorkspace
from tickpane.plans.results import write_and_read_back
from tickpane.plans.statistics.late_ticks import RepairableStats
from tickpane.sources.feed import Feed
from tickpane.sources.scratch import create_scratch_dir
from tickpane.streaming.statistics import start_closed_windows, start_statistics
from tickpane.windows import Windows


def moving_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job over the price topic and return each window's latest published entry."""
    replay = ReplayWorkspace(spark, "statistics")
    stats_topic = replay.topic("stats")
    start_statistics(Feed(spark, data_dir).tick_messages, stats_topic, replay.run)
    return get_latest_stats(stats_topic.read()).select(*WINDOW_KEY, *STATS_VALUES)


def moving_stats_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Stop the statistics job at ``cutoff``, resume it, and return each window's final state.

    Open windows keep their state across the restart, and later arrivals are excluded from windows that had closed.
    """
    replay = ReplayWorkspace(spark, "statistics-restart")
    stats_topic = replay.topic("stats")
    value_cols = ("n_ticks", *STATS_VALUES)
    for (price_topic,) in replay.in_two_deliveries(
        cutoff, Feed(spark, data_dir).tick_messages
    ):
        start_statistics(price_topic, stats_topic, replay.run, with_counts=True)
    return get_latest_stats(stats_topic.read(), values=value_cols).select(
        *WINDOW_KEY, *value_cols
    )


def moving_stats_closed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream final statistics only, appending each window once after it closes."""
    replay = ReplayWorkspace(spark, "closed-windows")
    start_closed_windows(Feed(spark, data_dir).tick_messages, replay.output, replay.run)
    return spark.read.parquet(replay.output)


def moving_stats_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a statistics table for all six windows from the tick archive."""
    table = RepairableStats(spark, output or create_scratch_dir(spark, "backfill"))
    table.rebuild(Feed(spark, data_dir).ticks.read())
    return table.read().drop("n_late")


def moving_stats_revisions(
    spark: SparkSession, data_dir: str, labels: tuple[str, ...] = ("30s", "1m")
) -> DataFrame:
    """Reconstruct each short window's revision history at 10-second intervals of arrival time."""
    return moving_stats.compute_window_revisions(
        decode_ticks(Feed(spark, data_dir).tick_messages.read()), Windows(labels)
    )


def stats_late_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a statistics table from on-time ticks, merge in the late ticks, and return the windows that changed."""
    ticks_df = Feed(spark, data_dir).ticks.read()
    table = RepairableStats(spark, output or create_scratch_dir(spark, "repair"))
    table.rebuild(ticks_df.filter(~repair.is_late()))
    table.merge_late(ticks_df.filter(repair.is_late()))
    merge_action = (
        F.when(F.col("n_late") == F.col("n_ticks"), "inserted")
        .otherwise("updated")
        .alias("merge_action")
    )
    return table.corrections().select(
        *WINDOW_KEY, merge_action, "n_ticks", "n_late", *STATS_VALUES
    )


def tick_summary_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 10-second, minute, hour and day rollups of the archive, partitioned by grain."""
    return write_and_read_back(
        moving_stats.summarise_ticks(Feed(spark, data_dir).ticks.read()),
        output,
        "grain",
    )


def time_weighted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute moving statistics weighted by each price's duration, to avoid bias from tick bursts."""
    return moving_stats.time_weighted_stats(Feed(spark, data_dir).ticks.read())


def moving_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute moving median and the 5th to 95th percentile price band."""
    return quantiles.compute_moving_quantiles(Feed(spark, data_dir).ticks.read())


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means and standard deviations after iterating three-sigma clipping to convergence."""
    clipped_df = robust.sigma_clipped_stats(Feed(spark, data_dir).ticks.read())
    return clipped_df.withColumnRenamed("bucket_start", "hour_start")
