"""Tick filtering and aggregation to closing prices."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from tickpane.functions.numbers import pack_sort_key
from tickpane.functions.times import (
    bucket_number,
    floor_time,
    parse_iso,
    wall_clock_as_utc,
)
from tickpane.windows import TICK_INTERVAL


def filter_timed_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and event time, regardless of price."""
    return ticks.filter(F.isnotnull("symbol") & F.isnotnull("event_time"))


def filter_complete_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, time and price, for moving statistics. Zero, negative and NaN prices are included."""
    return filter_timed_ticks(ticks).filter(F.isnotnull("price"))


def filter_plausible_ticks(ticks: DataFrame) -> DataFrame:
    """Keep complete ticks with a finite, positive price, as required for ratios and logarithms."""
    return filter_timed_ticks(ticks).filter(
        (F.col("price") > 0) & (F.col("price") < math.inf)
    )


def floor_event_time(
    ticks: DataFrame, interval: timedelta = TICK_INTERVAL
) -> DataFrame:
    """Round ``event_time`` down to a multiple of ``interval``."""
    return ticks.withColumn("event_time", floor_time("event_time", interval))


def series_to_ticks(
    df: DataFrame,
    key_col: str,
    value_col: str,
    time_col: str,
    interval: timedelta = TICK_INTERVAL,
) -> DataFrame:
    """Add the tick columns to any keyed time series, with times rounded down to ``interval``.

    Timestamps and ISO-8601 strings without a time zone are interpreted as UTC.
    """
    time_type = df.select(time_col).schema[0].dataType
    event_time = F.col(time_col)
    if isinstance(time_type, TimestampNTZType):
        event_time = wall_clock_as_utc(event_time)
    elif isinstance(time_type, StringType):
        event_time = parse_iso(event_time)
    return df.withColumns(
        {
            "symbol": F.col(key_col).cast("string"),
            "price": F.col(value_col).cast("double"),
            "event_time": floor_time(event_time, interval),
        }
    )


def tick_sort_key() -> Column:
    """Return a numeric sort key that orders ticks by event time, then id."""
    return pack_sort_key(F.unix_micros("event_time"), F.col("tick_id"))


def last_tick_value(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the group's last tick, ordered by event time, then id."""
    return F.max_by(column, tick_sort_key())


def get_closing_prices(ticks: DataFrame, bucket_duration: timedelta) -> DataFrame:
    """Return the last price per symbol and non-empty bucket, as ``symbol, bucket, close_price``."""
    buckets = ticks.groupBy(
        bucket_number("event_time", bucket_duration).alias("bucket"), "symbol"
    )
    return buckets.agg(last_tick_value("price").alias("close_price"))
