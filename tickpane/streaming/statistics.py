"""Streaming jobs that compute moving means and standard deviations from tick messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from tickpane.operators.messages import decode_ticks
from tickpane.operators.moving_stats import to_stats_messages, to_window_stats
from tickpane.operators.ticks import filter_complete_ticks
from tickpane.sources.topics import Topic
from tickpane.streaming.runtime import Mode, Run
from tickpane.streaming.window_state import Emit, aggregate_streaming_windows
from tickpane.windows import STANDARD_WINDOWS, STATS_LATENESS, Windows


def start_statistics(
    prices_topic: Topic,
    stats_topic: Topic,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    emit_mode: Emit = Emit.UPDATES,
    with_counts: bool = False,
) -> StreamingQuery:
    """Publish each micro-batch's emitted windows as one message per symbol and window start.

    By default, a window is emitted whenever new ticks update it. A batch that emits no windows publishes
    nothing. ``with_counts`` adds the field ``n_ticks`` to each entry.
    """
    emitted_windows = aggregate_streaming_windows(
        decode_ticks(prices_topic.stream()), run, windows, lateness, emit_mode
    )
    # No-data batches update no windows, so a live job in update mode can defer state eviction until new ticks arrive.
    enable_no_data_batches = emit_mode is Emit.CLOSED or run.mode is not Mode.LIVE
    return run.for_each_batch(
        to_stats_messages(emitted_windows, windows, with_counts),
        stats_topic.publish,
        emit_mode.output_mode,
        enable_no_data_batches,
    )


def start_closed_windows(
    prices_topic: Topic,
    path: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    ticked_starts_only: bool = False,
) -> StreamingQuery:
    """Append each window's final statistics to the table at ``path`` once, after the window closes."""
    ticks = filter_complete_ticks(decode_ticks(prices_topic.stream()))
    closed_windows = aggregate_streaming_windows(
        ticks, run, windows, lateness, Emit.CLOSED, ticked_starts_only
    )
    return run.append_to(to_window_stats(closed_windows, windows), path)
