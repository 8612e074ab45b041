"""Streaming sliding-window aggregation that stores panes rather than windows in Spark's state store.

Spark's built-in sliding aggregation would copy each tick into 669 windows, and in update mode it cannot be
chained after a cheaper per-pane aggregation. Instead, ticks are statelessly pre-aggregated into panes,
which are stored in state keyed by symbol and time block and merged into windows on output.

As in Spark, lateness is evaluated per window: a window closes once the maximum event time is
``lateness`` past its end, and a late tick still contributes to any of its windows that remain open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickpane.functions.moment_arrays import (
    FIELDS,
    merge_ranges,
    merge_runs,
    find_run_starts,
)
from tickpane.functions.moments import make_moments
from tickpane.functions.times import bucket_number, to_micros, is_epoch_aligned
from tickpane.operators.sliding import build_pane_blocks
from tickpane.operators.ticks import filter_timed_ticks
from tickpane.streaming.runtime import Run
from tickpane.windows import MILLISECOND, Windows

_ROWS_PER_COMBINE = 500_000
# Fields stored per pane. ``ticked`` is set if a tick falls exactly on the pane's start.
_PANE_FIELDS = ("pane", *FIELDS, "ticked")
_NUMBER = 0
_COUNT = 1
_MOMENTS = slice(1, 4)
_TICKED = 4
# Sentinel below any real pane number, used as the closing boundary until a watermark exists.
_NO_CLOSED_PANE = -(2**62)
# The year 2255 in epoch microseconds, just below the maximum pandas timestamp.
_MAX_PANDAS_MICROS = 9 * 10**15


class Emit(Enum):
    """When a window is emitted: on every change, or once when it has closed."""

    UPDATES = "updates"
    CLOSED = "closed"

    @property
    def output_mode(self) -> str:
        """The corresponding Structured Streaming output mode."""
        return "update" if self is Emit.UPDATES else "append"


def aggregate_streaming_windows(
    ticks: DataFrame,
    run: Run,
    windows: Windows,
    lateness: timedelta,
    emit_mode: Emit,
    ticked_starts_only: bool = False,
) -> DataFrame:
    """Aggregate ticks into sliding windows, returning ``symbol``, ``pane`` and one moments column per label.

    A moments column is null unless its window is emitted in the current micro-batch.
    With ``ticked_starts_only``, only windows with a tick exactly on their start are emitted. That tick
    may have a null price, since the scoring job still joins it.
    """
    # Spark drops input behind the watermark, and a pane is needed until its longest window has closed.
    watermark_delay = lateness + windows.longest
    max_event_time = to_pandas_safe_timestamp(F.col("newest"))
    panes = run.watermarked(
        _preaggregate_panes(ticks, windows, ticked_starts_only),
        max_event_time,
        watermark_delay,
    ).drop("newest")
    blocks = build_pane_blocks(*windows.ahead.values())
    slide_ms = windows.slide // MILLISECOND
    handler = _PaneStateHandler(
        windows.spans,
        slide_ms,
        blocks.size,
        emit_mode is Emit.CLOSED,
        ticked_starts_only,
    )
    emitted_windows = (
        blocks.spread(panes)
        .groupBy("block", "symbol")
        .applyInPandasWithState(
            lambda key, batches, state: handler.advance(*key, batches, state),
            ", ".join(
                [
                    "symbol STRING, pane BIGINT",
                    *[f"{name} DOUBLE" for name in handler.number_columns],
                ]
            ),
            "panes BINARY, closed_through BIGINT",
            emit_mode.output_mode,
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    moment_columns = [
        make_moments(
            F.col(f"n_{label}").cast("long"),
            F.col(f"mean_{label}"),
            F.col(f"m2_{label}"),
        ).alias(label)
        for label in windows.labels
    ]
    # Restore NaN values, which become null in the conversion from pandas to Spark.
    return emitted_windows.fillna(math.nan, handler.number_columns).select(
        "symbol", "pane", *moment_columns
    )


def to_pandas_safe_timestamp(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp for watermarking, capped to avoid overflow in pandas."""
    return F.timestamp_micros(F.least(epoch_micros, F.lit(_MAX_PANDAS_MICROS)))


def _preaggregate_panes(
    ticks: DataFrame, windows: Windows, include_null_price_starts: bool
) -> DataFrame:
    """Aggregate ticks by symbol and pane per micro-batch. ``newest`` is the maximum event time in epoch microseconds."""
    has_price = F.isnotnull("price")
    is_pane_start = is_epoch_aligned("event_time", windows.slide)
    price = F.coalesce("price", F.lit(0.0))
    event_micros = F.unix_micros("event_time")
    eligible_ticks = filter_timed_ticks(ticks).where(
        has_price | is_pane_start if include_null_price_starts else has_price
    )
    tick_moments = eligible_ticks.select(
        "symbol",
        bucket_number("event_time", windows.slide).alias("pane"),
        has_price.cast("double").alias("n"),
        price.alias("mean"),
        (price - price).alias("m2"),
        is_pane_start.alias("ticked"),
        # Backdate ticks with a null price so they cannot advance the watermark enough to close windows.
        F.when(has_price, event_micros)
        .otherwise(event_micros - to_micros(windows.longest))
        .alias("newest"),
    )
    # Combining before and after the shuffle yields one row per pane, however many partitions held its ticks.
    schema = tick_moments.schema.toNullable()
    return (
        tick_moments.mapInArrow(_combine_batches, schema)
        .repartition("symbol", "pane")
        .mapInArrow(_combine_batches, schema)
    )


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's rows by symbol and pane, in chunks of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _ROWS_PER_COMBINE:
            yield _merge_panes_by_key(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _merge_panes_by_key(pa.concat_batches(pending))


def _merge_panes_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    symbol_codes = batch["symbol"].dictionary_encode().indices.to_numpy()
    pane_numbers = batch["pane"].to_numpy()
    sort_indices = np.lexsort((pane_numbers, symbol_codes))
    run_starts = find_run_starts(symbol_codes[sort_indices], pane_numbers[sort_indices])

    def get_sorted_column(name: str) -> np.ndarray:
        return batch[name].to_numpy(zero_copy_only=False)[sort_indices]

    keys = [batch[name].take(sort_indices[run_starts]) for name in ("symbol", "pane")]
    moments = merge_runs(
        np.array([get_sorted_column(name) for name in FIELDS]), run_starts
    )
    max_values = [
        np.maximum.reduceat(get_sorted_column(name), run_starts)
        for name in ("ticked", "newest")
    ]
    return pa.record_batch([*keys, *moments, *max_values], names=batch.schema.names)


@dataclass(frozen=True)
class _PaneStateHandler:
    """Manage the pane state of each (block, symbol) group.

    Panes are stored in an array with one column per pane and one row per field in ``_PANE_FIELDS``.
    ``closed_through`` is a pane boundary: every window ending at or before it is closed.
    """

    spans: dict[str, int]
    slide_ms: int
    block_size: int
    emit_closed: bool
    ticked_starts_only: bool

    @property
    def number_columns(self) -> list[str]:
        return [f"{field}_{label}" for field in FIELDS for label in self.spans]

    @property
    def _longest(self) -> int:
        return max(self.spans.values())

    def advance(
        self,
        block: int,
        symbol: str,
        batches: Iterator[pd.DataFrame],
        state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        serialized_panes, prev_closed_through = (
            state.get if state.exists else (b"", _NO_CLOSED_PANE)
        )
        stored_panes = np.frombuffer(serialized_panes).reshape(len(_PANE_FIELDS), -1)
        new_panes = np.hstack(
            [
                [batch[name].to_numpy(float) for name in _PANE_FIELDS]
                for batch in batches
            ]
        )
        panes = self._add(stored_panes, new_panes)

        watermark_ms = state.getCurrentWatermarkMs()
        closed_through = (
            watermark_ms // self.slide_ms + self._longest
            if watermark_ms > 0
            else _NO_CLOSED_PANE
        )
        # The watermark comes from earlier micro-batches, so the new ticks are too late for windows closing now.
        source_panes = stored_panes if self.emit_closed else panes
        starts = self._starts(block, source_panes)
        ends = starts + np.array(list(self.spans.values()))[:, None]
        if self.emit_closed:
            emit_mask = (ends > prev_closed_through) & (ends <= closed_through)
        else:
            new_pane_numbers = np.sort(new_panes[_NUMBER])
            emit_mask = (ends > closed_through) & (
                np.searchsorted(new_pane_numbers, starts)
                < np.searchsorted(new_pane_numbers, ends)
            )
        if emit_mask.any():
            yield self._windows(
                symbol,
                source_panes[:, source_panes[_COUNT] > 0],
                starts,
                np.where(emit_mask, ends, starts),
            )
        self._keep(
            panes[:, panes[_NUMBER] + self._longest > closed_through],
            closed_through,
            state,
        )

    @staticmethod
    def _add(stored_panes: np.ndarray, new_panes: np.ndarray) -> np.ndarray:
        if not new_panes.size:
            return stored_panes
        panes = np.hstack([stored_panes, new_panes])
        panes = panes[:, np.argsort(panes[_NUMBER], kind="stable")]
        run_starts = find_run_starts(panes[_NUMBER])
        has_start_tick = np.maximum.reduceat(panes[_TICKED], run_starts)
        return np.vstack(
            [
                panes[_NUMBER, run_starts],
                merge_runs(panes[_MOMENTS], run_starts),
                has_start_tick,
            ]
        )

    def _starts(self, block: int, panes: np.ndarray) -> np.ndarray:
        """Return the window starts within ``block`` whose windows may overlap ``panes``."""
        pane_numbers = panes[_NUMBER].astype(np.int64)
        if self.ticked_starts_only or not len(pane_numbers):
            starts = pane_numbers[panes[_TICKED] > 0]
        else:
            starts = np.arange(
                pane_numbers[0] - self._longest + 1, pane_numbers[-1] + 1
            )
        return starts[starts // self.block_size == block]

    def _windows(
        self, symbol: str, panes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pd.DataFrame:
        moments = merge_ranges(panes[_NUMBER], panes[_MOMENTS], starts, ends)
        nonempty_mask = moments[0].any(axis=0)
        column_values = moments.reshape(-1, len(starts)).compress(nonempty_mask, axis=1)
        return pd.DataFrame(
            {
                "symbol": symbol,
                "pane": starts[nonempty_mask],
                **dict(zip(self.number_columns, column_values)),
            }
        )

    def _keep(self, panes: np.ndarray, closed_through: int, state: GroupState) -> None:
        """Store the panes that open windows need and set the next timeout, or remove the state if none remain."""
        if not panes.size:
            state.remove()
            return
        state.update((panes.tobytes(), closed_through))
        first_pane = int(panes[_NUMBER, 0])
        last_pane = int(panes[_NUMBER, -1])
        next_boundary = (
            max(closed_through, first_pane) + 1
            if self.emit_closed
            else last_pane + self._longest
        )
        # A timeout fires once the watermark is strictly past it.
        state.setTimeoutTimestamp(
            max(1, (next_boundary - self._longest) * self.slide_ms - 1)
        )
