"""Incrementally merge late ticks into moving statistics without re-reading earlier ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.moments import (
    merge_moments,
    moments_from_statistics,
    coalesce_moments,
    moments_to_statistics,
)
from tickpane.functions.times import to_micros, micros_between
from tickpane.windows import STATS_LATENESS


def is_late(lateness: timedelta = STATS_LATENESS) -> Column:
    """Return whether a tick arrived more than ``lateness`` after its event time."""
    return micros_between("event_time", "arrived_at") > to_micros(lateness)


def merge_late_stats(stored_stats: DataFrame, late_stats: DataFrame) -> DataFrame:
    """Return each window in ``late_stats`` merged with its matching ``stored_stats`` row, if any.

    ``n_late`` is the total number of ticks added by this and earlier corrections.
    """

    def get_moments(side: str) -> Column:
        return coalesce_moments(
            moments_from_statistics(
                *[
                    F.col(f"{side}.{name}")
                    for name in ("n_ticks", "avg_price", "std_price")
                ]
            )
        )

    join_key = ["window_start", "symbol", "window_label"]
    joined = late_stats.alias("late").join(
        stored_stats.alias("stored"), join_key, "left"
    )
    n_late = (F.coalesce("stored.n_late", F.lit(0)) + F.col("late.n_ticks")).alias(
        "n_late"
    )
    moment_columns = get_moments("stored").alias("before"), get_moments("late").alias(
        "added"
    )
    with_moments = joined.select(*join_key, "late.window_end", n_late, *moment_columns)
    merged = with_moments.withColumn(
        "moments", merge_moments(F.col("before"), F.col("added"))
    )
    return merged.select(
        *join_key, "window_end", *moments_to_statistics(F.col("moments")), "n_late"
    )
