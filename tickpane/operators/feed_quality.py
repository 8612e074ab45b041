"""Data quality reports for the tick feed: invalid ticks, frozen prices, lateness and volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.functions.numbers import is_finite
from tickpane.functions.times import (
    bucket_number,
    floor_div,
    floor_time,
    to_micros,
    micros_between,
    millis_between,
    is_epoch_aligned,
    utc_date,
)
from tickpane.operators.ordered import with_preceding_max, assign_run_ids
from tickpane.operators.skew import (
    GROUP_LIMIT,
    split_by_group_size,
    estimate_shuffle_partitions,
)
from tickpane.operators.ticks import filter_complete_ticks, filter_plausible_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    STANDARD_WINDOWS,
    STATS_LATENESS,
    TICK_INTERVAL,
    Windows,
)

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# 2**15 HyperLogLog buckets give a standard error of 0.6 percent.
_SKETCH_BITS = 15


def count_tick_faults(
    ticks: DataFrame, tick_interval: timedelta = TICK_INTERVAL
) -> DataFrame:
    """Count incomplete, invalid, misaligned, duplicate and conflicting ticks per symbol and arrival date.

    A conflict is an event time with more than one distinct price.
    """
    price = F.col("price")
    row_count = F.col("count")
    group_keys = ["symbol", "arrival_date"]

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    n_ticks = F.col("n_ticks")
    has_time = F.isnotnull("event_time")
    time_keys = [*group_keys, "event_time", "lane"]
    # Salt null event times to avoid skew. These ticks are never compared, so they need not share a partition.
    salted = ticks.withColumns(
        {
            "arrival_date": utc_date("arrived_at"),
            "lane": F.when(~has_time, F.hash(price)),
        }
    )
    # Event times are nearly unique, so map-side aggregation would only hold a whole input split in memory.
    price_counts = (
        salted.repartition(estimate_shuffle_partitions(ticks), *time_keys)
        .groupBy(*time_keys, "price")
        .count()
    )
    time_counts = price_counts.groupBy(*time_keys).agg(
        F.sum(row_count).alias("n_ticks"),
        sum_if(row_count, price.isNull()).alias("n_no_price"),
        sum_if(row_count, (price <= 0) | ~is_finite(price)).alias("n_bad_price"),
        F.count(price).alias("n_prices"),
    )
    return time_counts.groupBy(*group_keys).agg(
        F.sum(n_ticks).alias("n_ticks"),
        F.sum("n_no_price").alias("n_no_price"),
        sum_if(n_ticks, ~has_time).alias("n_no_time"),
        F.sum("n_bad_price").alias("n_bad_price"),
        sum_if(n_ticks, ~is_epoch_aligned("event_time", tick_interval)).alias(
            "n_off_step"
        ),
        sum_if(n_ticks - F.col("n_no_price") - F.col("n_prices"), has_time).alias(
            "n_repeats"
        ),
        F.count_if(has_time & (F.col("n_prices") > 1)).alias("n_conflicts"),
    )


def detect_frozen_prices(
    ticks: DataFrame,
    min_ticks: int = 5,
    min_duration: timedelta = MINUTE,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Find runs of at least ``min_ticks`` consecutive plausible ticks at one price lasting ``min_duration`` or more.

    Runs are first found within time slices of that duration. Only a slice's first and last run can be
    long enough, so at most two rows per slice reach the final per-symbol merge.
    """
    runs = filter_plausible_ticks(ticks).select(
        bucket_number("event_time", min_duration).alias("slice"),
        "symbol",
        "price",
        F.col("event_time").alias("run_start"),
        F.col("tick_id").alias("first_tick_id"),
        F.col("event_time").alias("run_end"),
        F.lit(1).cast("long").alias("n_ticks"),
        F.lit(True).alias("opens"),
        F.lit(True).alias("closes"),
    )
    runs, skewed = split_by_group_size(runs, ["slice", "symbol"], group_limit)
    is_boundary_run = F.col("opens") | F.col("closes")
    if skewed is not None:
        # Tick IDs are unique, so an ID range within one timestamp is a contiguous partition of bounded size.
        skewed = skewed.withColumns(
            {
                "instant": F.col("run_start"),
                "ids": floor_div(F.col("first_tick_id"), group_limit),
            }
        )
        partial_runs = _merge_adjacent_runs(
            skewed, ["instant", "ids", "slice", "symbol"]
        ).filter(is_boundary_run)
        runs = runs.unionByName(partial_runs.drop("instant", "ids"))
    boundary_runs = _merge_adjacent_runs(runs, ["slice", "symbol"]).filter(
        is_boundary_run
    )
    return (
        _merge_adjacent_runs(boundary_runs, ["symbol"])
        .filter(
            (F.col("n_ticks") >= min_ticks)
            & (micros_between("run_start", "run_end") >= to_micros(min_duration))
        )
        .select("first_tick_id", "symbol", "price", "run_start", "run_end", "n_ticks")
    )


def _merge_adjacent_runs(runs: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge adjacent runs with the same price within each partition defined by ``partition_cols``.

    ``opens`` and ``closes`` flag runs at the start or end of the partition in which they were found.
    Two runs are adjacent only if one ends its partition and the other starts the next. Interior runs
    with no neighbour at the same price can never become long enough and are dropped.
    """
    window_spec = Window.partitionBy(*partition_cols).orderBy(
        "run_start", "first_tick_id"
    )
    continues_run = (
        F.lag("closes").over(window_spec)
        & F.col("opens")
        & (F.lag("price").over(window_spec) == F.col("price"))
    )
    ranked = runs.withColumns(
        {
            "continues": continues_run,
            "place": F.row_number().over(window_spec),
            "next_price": F.lead("price").over(window_spec),
        }
    )
    is_first = F.col("place") == 1
    is_last = F.isnull("next_price")
    is_merge_candidate = F.col("continues") | (F.col("next_price") == F.col("price"))
    return (
        assign_run_ids(
            ranked.filter(is_first | is_last | is_merge_candidate),
            window_spec,
            F.col("continues"),
        )
        .groupBy(*partition_cols, "run", "price")
        .agg(
            F.min("run_start").alias("run_start"),
            F.min_by("first_tick_id", "place").alias("first_tick_id"),
            F.max("run_end").alias("run_end"),
            F.sum("n_ticks").alias("n_ticks"),
            F.bool_or(is_first).alias("opens"),
            F.bool_or(is_last).alias("closes"),
        )
        .drop("run")
    )


def late_ticks(
    ticks: DataFrame,
    windows: Windows = STANDARD_WINDOWS,
    allowed_lateness: timedelta = STATS_LATENESS,
) -> DataFrame:
    """Return decoded ticks that arrive after any of their windows closed, with the number of windows missed.

    A window is closed once the maximum event time at a lower offset is ``allowed_lateness`` past its end.
    """
    tick_times = materialise(
        filter_complete_ticks(ticks).select("msg_offset", "symbol", "event_time"),
        "tick-times",
    )
    watermark_pane = floor_div(
        F.unix_micros("front") - to_micros(allowed_lateness), to_micros(windows.slide)
    )
    # For each window length, the windows containing a tick end at successive pane boundaries after it.
    panes_behind = watermark_pane - bucket_number("event_time", windows.slide)
    n_missed = sum(
        F.least(panes_behind, F.lit(span)) for span in windows.spans.values()
    )
    return (
        with_preceding_max(tick_times, "msg_offset", "event_time")
        .filter(panes_behind > 0)
        .select(
            *tick_times.columns,
            millis_between("event_time", "front").alias("behind_ms"),
            n_missed.cast("int").alias("n_windows_missed"),
        )
    )


def compute_lateness_profile(
    message_times: DataFrame,
    limits_seconds: Sequence[int] = (1, 10, 30, 60, 300, 900, 3600),
) -> DataFrame:
    """Count the ``msg_offset, time`` rows of one topic that lag an earlier row by more than each limit."""
    valid_times = materialise(
        message_times.select("msg_offset", "time").filter(F.isnotnull("time")),
        "message-times",
    )
    delay = micros_between("time", "front")
    late_counts = [
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.count_if(delay > to_micros(limit * SECOND)).alias("n_late"),
        )
        for limit in limits_seconds
    ]
    with_max_time = with_preceding_max(valid_times, "msg_offset", "time")
    totals = with_max_time.agg(
        F.count("*").alias("n_messages"), F.array(*late_counts).alias("counts")
    )
    return totals.select("n_messages", F.inline("counts")).select(
        "limit_seconds",
        "n_messages",
        "n_late",
        F.try_divide("n_late", "n_messages").alias("late_share"),
    )


def compute_arrival_lags(
    message_times: DataFrame,
    quantiles: Mapping[str, float] = LAG_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Summarise the lag from message ``time`` to arrival per topic and arrival hour.

    The ``quantiles`` are observed lags with a rank error of at most ``n_messages / accuracy``.
    """
    lag = millis_between("time", "arrived_at")
    percentiles = F.percentile_approx(lag, list(quantiles.values()), accuracy)
    return (
        message_times.filter(F.isnotnull("time"))
        .groupBy("topic", floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
            F.max(lag).alias("max_ms"),
        )
    )


def estimate_feed_cardinality(ticks: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct counts of plausible ticks per hour and day.

    HyperLogLog sketches are built once per hour, then merged for the daily estimates.
    """
    distinct_keys = {
        "n_symbols": ["symbol"],
        "n_tick_times": ["symbol", "event_time"],
        "n_price_levels": ["symbol", "price"],
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in distinct_keys.items()
    ]
    by_hour = filter_plausible_ticks(ticks).groupBy(
        floor_time("event_time", HOUR).alias("hour")
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("hour", duration).alias("period_start"),
        )
        for grain, duration in (("hour", HOUR), ("day", DAY))
    ]
    return (
        by_hour.agg(F.count("*").alias("n_ticks"), *sketches)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ],
        )
    )
