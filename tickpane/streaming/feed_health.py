"""Streaming jobs for feed health: tick deduplication and outage tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpane.functions.times import format_interval, to_micros, millis_between
from tickpane.operators.messages import decode_ticks
from tickpane.operators.ticks import filter_complete_ticks, filter_timed_ticks
from tickpane.session import settings
from tickpane.sources.topics import Topic
from tickpane.streaming.runtime import Run
from tickpane.windows import DAY, MINUTE, STATS_LATENESS

# Event times are shifted forward by this much for session windows, to preserve gaps between pre-1970 timestamps.
_CLOCK_OFFSET = 1_000_000 * DAY


def start_deduplication(
    prices: Topic, path: str, run: Run, lateness: timedelta = STATS_LATENESS
) -> StreamingQuery:
    """Deduplicate complete ticks and append them to the table at ``path``.

    A tick is emitted and evicted from state once it is ``lateness`` behind the latest tick. Any tick that
    arrives later than that is dropped, whether or not it is a duplicate.
    """
    ticks = filter_complete_ticks(decode_ticks(prices.stream())).select(
        "symbol", "event_time", "price"
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
    deduplicated_ticks = (
        run.watermarked(ticks, "event_time", lateness)
        .groupBy("clock", *ticks.columns)
        .count()
    )
    return run.append_to(deduplicated_ticks.select(ticks.columns), path)


def start_sessions(
    ticks: DataFrame,
    path: str,
    run: Run,
    max_gap: timedelta = MINUTE,
    lateness: timedelta = STATS_LATENESS,
) -> StreamingQuery:
    """Append each symbol's closed sessions to the table at ``path``. A gap longer than ``max_gap`` ends a session."""
    shifted_time = F.timestamp_micros(
        F.unix_micros("event_time") + to_micros(_CLOCK_OFFSET)
    )
    tick_times = run.watermarked(
        filter_timed_ticks(ticks).select("symbol", "event_time"), shifted_time, lateness
    )
    sessions = tick_times.groupBy(
        "symbol", F.session_window("clock", format_interval(max_gap))
    ).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_ticks"),
    )
    # Sessions are shuffled by symbol alone, so merge them within each partition first.
    with settings(
        ticks.sparkSession,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"},
    ):
        return run.append_to(sessions.drop("session_window"), path)


def with_outages(sessions: DataFrame) -> DataFrame:
    """Add ``outage_ms``, the time since the end of the symbol's previous session; null for its first session."""
    previous_end = F.lag("session_end").over(
        Window.partitionBy("symbol").orderBy("session_start")
    )
    return sessions.withColumn(
        "outage_ms", millis_between(previous_end, "session_start")
    )
