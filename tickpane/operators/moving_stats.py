"""Moving averages and standard deviations over a table of ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.functions.moments import (
    moments_from_shifted_sums,
    aggregate_moments,
    moments_to_statistics,
)
from tickpane.functions.times import (
    bucket_number,
    bucket_start,
    floor_div,
    floor_time,
    to_micros,
)
from tickpane.operators.labels import unpivot_labels
from tickpane.operators.messages import encode_stats, build_entry_array
from tickpane.operators.skew import TimeBlocks, estimate_shuffle_partitions
from tickpane.operators.sliding import (
    aggregate_all_windows,
    build_pane_blocks,
    compute_pane_moments,
)
from tickpane.operators.ticks import filter_complete_ticks, filter_plausible_ticks
from tickpane.windows import (
    MINUTE,
    SECOND,
    SLIDE_DURATION,
    STANDARD_WINDOWS,
    Windows,
    parse_duration,
)

WINDOW_KEY = ("symbol", "window_start", "window_label")
_TIME_WEIGHTED_PANES_PER_BLOCK = 60


def compute_moving_stats(
    ticks: DataFrame, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of every window containing a complete tick."""
    return to_window_stats(compute_window_moments(ticks, windows), windows)


def compute_window_moments(ticks: DataFrame, windows: Windows) -> DataFrame:
    """Return ``symbol, pane`` and one moments column per label for the windows starting at that pane."""
    return aggregate_all_windows(
        compute_pane_moments(filter_complete_ticks(ticks), windows.slide), windows.ahead
    )


def to_window_stats(wide_df: DataFrame, windows: Windows) -> DataFrame:
    """Convert rows of ``symbol, pane`` and per-label moments columns to one statistics row per window."""
    span = F.coalesce(
        *[
            F.when(F.col("window_label") == label, n_panes)
            for label, n_panes in windows.spans.items()
        ]
    )
    return unpivot_labels(wide_df, windows.labels).select(
        "symbol",
        bucket_start(F.col("pane"), windows.slide).alias("window_start"),
        "window_label",
        bucket_start(F.col("pane") + span, windows.slide).alias("window_end"),
        *moments_to_statistics(F.col("moments")),
    )


def to_stats_messages(
    wide_df: DataFrame, windows: Windows, with_counts: bool = False
) -> DataFrame:
    """Encode each row of per-label moments as a statistics message. ``with_counts`` adds ``n_ticks`` to its entries."""

    def build_entry_fields(moments: Column) -> list[Column]:
        n_ticks, avg_price, std_price = moments_to_statistics(moments)
        return [avg_price, std_price, *([n_ticks] if with_counts else [])]

    window_start = bucket_start(F.col("pane"), windows.slide).alias("window_start")
    return encode_stats(
        wide_df.select(
            "symbol",
            window_start,
            build_entry_array(windows.labels, build_entry_fields).alias("windows"),
        )
    )


def compute_window_revisions(
    ticks: DataFrame, windows: Windows, trigger_interval: timedelta = SLIDE_DURATION
) -> DataFrame:
    """Compute each window's cumulative statistics after every ``trigger_interval`` in which it received a tick.

    ``known_at`` is the first multiple of ``trigger_interval`` after a tick's ``arrived_at``, and ``revision``
    numbers a window's rows from 1.
    """
    partial_moments = (
        filter_complete_ticks(ticks)
        .groupBy(
            "symbol",
            bucket_number("event_time", windows.slide).alias("pane"),
            bucket_start(
                bucket_number("arrived_at", trigger_interval) + 1, trigger_interval
            ).alias("known_at"),
        )
        .agg(aggregate_moments("price").alias("part"))
    )
    # Repartition before the explode to shuffle each partial aggregate once rather than once per window.
    blocks = build_pane_blocks(*windows.ahead.values())
    partitioned = blocks.spread(partial_moments).repartition("block", "symbol")
    start_panes = {
        label: F.sequence(F.col("pane") - (span - 1), "pane")
        for label, span in windows.spans.items()
    }
    unpivoted = unpivot_labels(
        partitioned.withColumns(start_panes), windows.labels, "starts"
    )
    window_updates = blocks.own_rows(unpivoted.withColumn("pane", F.explode("starts")))

    window_spec = Window.partitionBy("pane", "block", "symbol", "window_label").orderBy(
        "known_at"
    )
    partial, base = F.col("part"), F.col("base")
    delta = partial["mean"] - base

    def running_sum(term: Column) -> Column:
        return F.sum(term).over(window_spec)

    cumulative_moments = moments_from_shifted_sums(
        base,
        running_sum(partial["n"]),
        running_sum(partial["n"] * delta),
        running_sum(partial["m2"] + partial["n"] * delta * delta),
    )
    revisions = window_updates.withColumn(
        "base", F.first(partial["mean"]).over(window_spec)
    ).withColumns(
        {
            "moments": cumulative_moments,
            "sum_of_means": running_sum(partial["mean"]),
            "revision": F.dense_rank().over(window_spec),
            "repeats_revision": F.lag("known_at")
            .over(window_spec)
            .eqNullSafe(F.col("known_at")),
        }
    )
    # Deltas from an infinite base are NaN; in that case the plain sum of the means gives the correct mean.
    moments = F.col("moments").withField(
        "mean", F.nanvl("moments.mean", "sum_of_means")
    )
    return revisions.filter(~F.col("repeats_revision")).select(
        "symbol",
        bucket_start(F.col("pane"), windows.slide).alias("window_start"),
        "window_label",
        "known_at",
        "revision",
        *moments_to_statistics(moments),
    )


def summarise_ticks(
    ticks: DataFrame, grains: Sequence[str] = ("10s", "1m", "1h", "1d")
) -> DataFrame:
    """Compute count, min, max, mean and standard deviation of plausible prices in tumbling windows of each grain."""
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("event_time", parse_duration(grain)).alias("bucket_start"),
        )
        for grain in grains
    ]
    n_ticks, avg_price, std_price = moments_to_statistics(aggregate_moments("price"))
    return (
        filter_plausible_ticks(ticks)
        .select("symbol", "price", F.inline(F.array(*buckets)))
        .groupBy("symbol", "grain", "bucket_start")
        .agg(
            n_ticks,
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg_price,
            std_price,
        )
    )


def time_weighted_stats(
    ticks: DataFrame,
    label: str = "5m",
    slide: timedelta = SLIDE_DURATION,
    max_hold: timedelta = MINUTE,
) -> DataFrame:
    """Compute the moving time-weighted average price (TWAP) and population standard deviation.

    Each price is weighted by how long it was in effect: until the symbol's next tick, capped at ``max_hold``.
    ``covered_seconds`` is the time within the window during which any price was in effect.
    """
    n_partitions = estimate_shuffle_partitions(ticks)
    panes = _compute_time_weighted_moments(
        filter_plausible_ticks(ticks), slide, max_hold, n_partitions
    )
    moments = F.col(label)
    return aggregate_all_windows(
        panes, Windows((label,), slide).ahead, n_tasks=n_partitions
    ).select(
        "symbol",
        bucket_start(F.col("pane"), slide).alias("window_start"),
        (moments["n"] / to_micros(SECOND)).alias("covered_seconds"),
        moments["mean"].alias("avg_price"),
        F.sqrt(moments["m2"] / moments["n"]).alias("std_price"),
    )


def _compute_time_weighted_moments(
    ticks: DataFrame, slide: timedelta, max_hold: timedelta, n_partitions: int
) -> DataFrame:
    """Return ``symbol, pane, moments``, weighting each price by the microseconds it was in effect within the pane."""
    pane_micros = to_micros(slide)
    max_hold_micros = to_micros(max_hold)
    valid_from = F.col("since")
    valid_to = F.col("until")
    pane = F.col("pane")
    # Keep the last tick per symbol and timestamp. Duplicates are rare, so skip map-side aggregation.
    partitioned_ticks = ticks.withColumn(
        "since", F.unix_micros("event_time")
    ).repartition(n_partitions, "since", "symbol")
    prices = partitioned_ticks.groupBy("since", "symbol").agg(
        F.max_by("price", "tick_id").alias("price")
    )

    # Each block also gets earlier prices that may still be in effect, so its panes aggregate without another shuffle.
    blocks = TimeBlocks(
        "since", _TIME_WEIGHTED_PANES_PER_BLOCK * pane_micros, look_back=max_hold_micros
    )
    partitioned_prices = blocks.spread(prices).repartition(
        n_partitions, "block", "symbol"
    )
    intervals = partitioned_prices.withColumn(
        "until",
        F.least(F.lead(valid_from).over(blocks.in_order), valid_from + max_hold_micros),
    )
    overlapping_panes = F.sequence(
        floor_div(valid_from, pane_micros), floor_div(valid_to - 1, pane_micros)
    )
    clipped_bounds = {
        "since": F.greatest(valid_from, pane * pane_micros),
        "until": F.least(valid_to, (pane + 1) * pane_micros),
    }
    pane_intervals = blocks.own_rows(
        intervals.withColumn("pane", F.explode(overlapping_panes)).withColumns(
            clipped_bounds
        )
    )

    group_keys = ["pane", "block", "symbol"]
    weight = valid_to - valid_from
    delta = F.col("price") - F.col("base")
    with_base = pane_intervals.withColumn(
        "base", F.max_by("price", weight).over(Window.partitionBy(*group_keys))
    )
    moments = moments_from_shifted_sums(
        F.col("base"),
        F.sum(weight),
        F.sum(weight * delta),
        F.sum(weight * delta * delta),
    )
    return with_base.groupBy(*group_keys, "base").agg(moments.alias("moments"))
