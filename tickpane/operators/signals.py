"""Time series and signals on the window grid: forward-filled prices, crossovers, EWMA scores and a backtest."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.functions.moments import (
    round_for_threshold,
    has_variance,
    zscore_from_moments,
)
from tickpane.functions.times import bucket_start, floor_div, to_micros, millis_between
from tickpane.operators.sliding import (
    aggregate_all_windows,
    build_pane_blocks,
    compute_pane_moments,
)
from tickpane.operators.smoothing import BUCKETS_PER_BLOCK, with_ewma_stats
from tickpane.operators.ticks import (
    get_closing_prices,
    last_tick_value,
    filter_plausible_ticks,
)
from tickpane.windows import MINUTE, SLIDE_DURATION, Windows

# Tolerances, relative to the price, for treating two means as equal and a standard deviation as zero.
_TIE_TOLERANCE = 1e-9
_NEGLIGIBLE_STD = 1e-7


def forward_fill_grid(
    ticks: DataFrame, step: timedelta = SLIDE_DURATION, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the latest plausible tick at or before each multiple of ``step``, if its age is below ``max_age``."""

    def ceil_to_pane(epoch_micros: Column) -> Column:
        return floor_div(epoch_micros - 1, to_micros(step)) + 1

    latest_ticks = (
        filter_plausible_ticks(ticks)
        .groupBy(ceil_to_pane(F.unix_micros("event_time")).alias("pane"), "symbol")
        .agg(
            F.max("event_time").alias("seen"),
            *[last_tick_value(name).alias(name) for name in ("tick_id", "price")],
        )
    )
    blocks = build_pane_blocks(range(math.ceil(max_age / step) + 1))
    expiry_pane = ceil_to_pane(F.unix_micros("seen") + to_micros(max_age))
    stop_pane = F.least(F.lead("pane").over(blocks.in_order), expiry_pane)
    grid_time = bucket_start(F.col("pane"), step)
    return (
        blocks.with_columns(latest_ticks, {"stop": stop_pane})
        .filter(F.col("pane") < F.col("stop"))
        .withColumn("pane", F.explode(F.sequence("pane", F.col("stop") - 1)))
        .withColumns(
            {"grid_time": grid_time, "age_ms": millis_between("seen", grid_time)}
        )
        .select("symbol", "grid_time", "tick_id", "price", "age_ms")
    )


def detect_mean_crossovers(
    ticks: DataFrame,
    fast: str = "1m",
    slow: str = "15m",
    slide: timedelta = SLIDE_DURATION,
) -> DataFrame:
    """Return the grid times at which a symbol's ``fast`` trailing mean crosses its ``slow`` trailing mean.

    Times with an empty fast window or with tied means are skipped.
    """
    panes = compute_pane_moments(filter_plausible_ticks(ticks), slide)
    mean_diff = F.col("fast_avg") - F.col("slow_avg")
    with_direction = (
        aggregate_all_windows(panes, Windows((fast, slow), slide).behind)
        .select(
            "symbol",
            "pane",
            F.col(fast)["mean"].alias("fast_avg"),
            F.col(slow)["mean"].alias("slow_avg"),
        )
        .filter(F.abs(mean_diff) > _TIE_TOLERANCE * F.col("slow_avg"))
        .withColumn("direction", F.when(mean_diff > 0, "up").otherwise("down"))
    )
    # The previous direction can be arbitrarily far back, so first reduce each block to its first row and changes.
    blocks = build_pane_blocks()
    direction = F.col("direction")
    previous_direction = F.col("previous")
    candidates = blocks.with_columns(
        with_direction, {"previous": F.lag(direction).over(blocks.in_order)}
    )
    return (
        candidates.filter(~direction.eqNullSafe(previous_direction))
        .withColumn(
            "previous",
            F.lag(direction).over(Window.partitionBy("symbol").orderBy("pane")),
        )
        .filter(direction != previous_direction)
        .select(
            "symbol",
            bucket_start(F.col("pane"), slide).alias("cross_time"),
            "direction",
            "fast_avg",
            "slow_avg",
        )
    )


def compute_ewma_scores(
    ticks: DataFrame,
    step: timedelta = SLIDE_DURATION,
    smoothing: float = 0.1,
    block_size: int = BUCKETS_PER_BLOCK,
) -> DataFrame:
    """Score each bucket's close against the exponentially weighted mean and standard deviation of earlier closes.

    ``ew_avg`` and ``ew_std`` include the current row. Empty buckets cause no decay.
    """
    mean = F.col("mean_before")
    std = F.sqrt("variance_before")
    score = F.when(
        std > _NEGLIGIBLE_STD * mean, (F.col("close_price") - mean) / std
    ).otherwise(0.0)
    return with_ewma_stats(
        get_closing_prices(filter_plausible_ticks(ticks), step), smoothing, block_size
    ).select(
        "symbol",
        bucket_start(F.col("bucket"), step).alias("bucket_start"),
        "close_price",
        F.col("mean").alias("ew_avg"),
        F.sqrt("variance").alias("ew_std"),
        score.alias("zscore_price"),
    )


def compute_forward_returns(
    ticks: DataFrame,
    baseline: str = "15m",
    horizon: timedelta = 5 * MINUTE,
    max_age: timedelta = MINUTE,
    threshold: float = 2.0,
    min_prices: int = 10,
) -> DataFrame:
    """Summarise log returns over the ``horizon`` after a high, low or normal trailing score, per symbol.

    A grid time is included if its ``baseline`` window has at least ``min_prices`` prices and non-zero variance,
    and a close no older than ``max_age`` exists both at that time and one horizon later.
    """
    panes = compute_pane_moments(
        filter_plausible_ticks(ticks),
        SLIDE_DURATION,
        last_tick_value("price").alias("close"),
    )
    lookback_panes = max_age // SLIDE_DURATION
    horizon_panes = horizon // SLIDE_DURATION
    close_ranges = {
        "now": range(-lookback_panes, 0),
        "later": range(horizon_panes - lookback_panes, horizon_panes),
    }
    observations = aggregate_all_windows(
        panes, Windows((baseline,)).behind, close_ranges
    ).filter(
        F.isnotnull("now")
        & F.isnotnull("later")
        & has_variance(F.col(baseline), min_prices)
    )
    score = round_for_threshold(zscore_from_moments(F.col("now"), F.col(baseline)))
    band = (
        F.when(score >= threshold, "high")
        .when(score <= -threshold, "low")
        .otherwise("normal")
    )
    log_return = F.log(F.col("later") / F.col("now"))
    return observations.groupBy("symbol", band.alias("band")).agg(
        F.count("*").alias("n_cases"),
        F.count_if(log_return > 0).alias("n_up"),
        F.count_if(log_return < 0).alias("n_down"),
        F.avg(log_return).alias("avg_return"),
    )
