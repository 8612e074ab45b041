"""Incrementally maintained aggregates: latest prices, latest statistics and price bars.

Each ``combine_*`` function returns the same columns as its input, with one row per key. The aggregations are
commutative and associative, so the same function reduces a batch and merges it with the stored state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.functions.times import floor_time, to_micros
from tickpane.operators.messages import (
    STATS_KEY,
    STATS_VALUES,
    get_latest_entries,
    explode_stats_entries,
)
from tickpane.operators.ticks import (
    last_tick_value,
    filter_plausible_ticks,
    tick_sort_key,
)
from tickpane.windows import MINUTE


def to_latest_price_rows(ticks: DataFrame) -> DataFrame:
    """Convert each plausible tick to an input row for :func:`combine_prices`."""
    return filter_plausible_ticks(ticks).select(
        "symbol", "tick_id", "event_time", "price", F.lit(1).alias("n_ticks")
    )


def combine_prices(prices: DataFrame) -> DataFrame:
    """Return the latest tick and total tick count for each symbol."""
    return prices.groupBy("symbol").agg(
        last_tick_value("tick_id").alias("tick_id"),
        F.max("event_time").alias("event_time"),
        last_tick_value("price").alias("price"),
        F.sum("n_ticks").alias("n_ticks"),
    )


def flag_stale_feeds(
    latest_prices: DataFrame, max_lag: timedelta = MINUTE
) -> DataFrame:
    """Add ``is_quiet``, true if a symbol's latest tick is more than ``max_lag`` behind the latest tick overall."""
    event_micros = F.unix_micros("event_time")
    max_event_micros = latest_prices.agg(F.max(event_micros)).scalar()
    return latest_prices.withColumn(
        "is_quiet", max_event_micros - event_micros > to_micros(max_lag)
    )


def to_latest_stats_rows(stats_messages: DataFrame) -> DataFrame:
    """Convert statistics entries with a complete window key, for any label, to rows for :func:`combine_revisions`."""
    entries = explode_stats_entries(stats_messages).dropna(subset=list(STATS_KEY))
    return entries.select(
        *STATS_KEY,
        "msg_offset",
        "entry_index",
        *STATS_VALUES,
        F.lit(1).alias("n_revisions"),
    )


def combine_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest published revision and total revision count for each window."""
    return get_latest_entries(
        revisions, STATS_KEY, STATS_VALUES, F.sum("n_revisions").alias("n_revisions")
    )


def to_price_bar_rows(ticks: DataFrame, bar_duration: timedelta = MINUTE) -> DataFrame:
    """Convert each plausible tick to a single-tick OHLC bar. ``opened`` and ``closed`` are tick sort keys."""
    return filter_plausible_ticks(ticks).select(
        "symbol",
        floor_time("event_time", bar_duration).alias("bar_start"),
        *[
            F.col("price").alias(f"{prefix}_price")
            for prefix in ("open", "high", "low", "close")
        ],
        F.lit(1).alias("n_ticks"),
        tick_sort_key().alias("opened"),
        tick_sort_key().alias("closed"),
    )


def combine_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one OHLC bar per symbol and ``bar_start``."""
    return bars.groupBy("symbol", "bar_start").agg(
        F.min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "closed").alias("close_price"),
        F.sum("n_ticks").alias("n_ticks"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )
