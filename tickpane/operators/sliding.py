"""Pane-based sliding window aggregation.

With the default settings a tick falls in 669 windows, and ``window(time, length, slide)`` would duplicate
it for each one. Instead, Spark pre-aggregates ticks to one row of moments per symbol and pane, which reduces
skew from high-volume symbols, and then groups those rows by symbol and time block. Each group is bounded
by the block size and is merged into windows within a single task.

A range frame could do that last step, but Spark recomputes such a frame for every row: 669 panes
per row at the default slide, and 66,900 at a slide of 100 ms.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.moment_arrays import FIELDS, merge_ranges
from tickpane.functions.moments import MOMENTS_TYPE, aggregate_moments
from tickpane.functions.times import (
    bucket_number,
    floor_div,
    to_micros,
    is_epoch_aligned,
)
from tickpane.operators.labels import label_micros
from tickpane.operators.skew import TimeBlocks
from tickpane.sources.scratch import materialise

# Maps each window name to its pane offsets, relative to the pane at which the window is evaluated.
Ranges = Mapping[str, range]

# Block size as a multiple of look-back plus look-ahead, so that few panes are duplicated across blocks.
_CONTEXTS_PER_BLOCK = 8
_MIN_BLOCK_PANES = 2160


def compute_pane_moments(
    ticks: DataFrame, slide: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ticks to ``symbol, pane, moments`` plus any ``extra_aggs``, one row per symbol and non-empty pane."""
    panes = ticks.groupBy(bucket_number("event_time", slide).alias("pane"), "symbol")
    return panes.agg(aggregate_moments("price").alias("moments"), *extra_aggs)


def build_pane_blocks(*offset_ranges: range) -> TimeBlocks:
    """Build pane blocks with enough look-back and look-ahead to cover ``offset_ranges``."""
    look_back = max([0, *[-offsets.start for offsets in offset_ranges]])
    look_ahead = max([0, *[offsets.stop for offsets in offset_ranges]])
    block_size = max(_CONTEXTS_PER_BLOCK * (look_back + look_ahead), _MIN_BLOCK_PANES)
    return TimeBlocks("pane", block_size, look_back, look_ahead)


def aggregate_all_windows(
    panes: DataFrame,
    ranges: Ranges,
    close_ranges: Ranges | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return ``symbol, pane`` and the moments of each of ``ranges``, wherever at least one contains a price.

    Each of ``close_ranges`` adds the ``close`` of its last pane, which requires that column in ``panes``.
    """
    close_ranges = close_ranges or {}
    blocks = build_pane_blocks(*ranges.values(), *close_ranges.values())
    look_back = blocks.look_back
    look_ahead = blocks.look_ahead

    def merge_block(rows: pa.Table, block_range: range) -> dict[str, pa.Array]:
        pane = rows["pane"].to_numpy()
        at = np.arange(
            max(block_range.start, pane[0] - look_ahead),
            min(block_range.stop, pane[-1] + look_back + 1),
        )
        start, stop = np.searchsorted(pane, range_bounds(at, ranges))
        at = at[(start < stop).any(axis=0)]
        return {
            "pane": at,
            **_merged(rows, at, ranges),
            **_get_last_closes(rows, at, close_ranges),
        }

    flat_panes = panes.select(
        "symbol", "pane", "moments.*", *(["close"] if close_ranges else [])
    )
    output_schema = {
        "pane": "BIGINT",
        **dict.fromkeys(ranges, MOMENTS_TYPE),
        **dict.fromkeys(close_ranges, "DOUBLE"),
    }
    return blocks.apply(flat_panes, merge_block, output_schema, n_tasks)


def aggregate_selected_windows(panes: DataFrame, ranges: Ranges) -> DataFrame:
    """Like :func:`aggregate_all_windows`, but evaluated only at the rows of ``panes`` where ``wanted`` is true.

    The selected rows may have null moments.
    """

    def merge_block(rows: pa.Table, block_range: range) -> dict[str, pa.Array]:
        pane = rows["pane"].to_numpy()
        at = pane[
            rows["wanted"].to_numpy()
            & (pane >= block_range.start)
            & (pane < block_range.stop)
        ]
        return {"pane": at, **_merged(rows.drop_null(), at, ranges)}

    flat_panes = panes.select("symbol", "pane", "wanted", "moments.*")
    output_schema = {"pane": "BIGINT", **dict.fromkeys(ranges, MOMENTS_TYPE)}
    return build_pane_blocks(*ranges.values()).apply(
        flat_panes, merge_block, output_schema
    )


def join_boundary_ticks(
    windows: DataFrame, ticks: DataFrame, slide: timedelta, labels: Sequence[str]
) -> DataFrame:
    """Join each window that is not aligned to ``slide`` to its ticks in the two panes it partially covers.

    ``windows`` has ``symbol, window_start, window_label``. If all windows are aligned, ``ticks`` is not read.
    """
    start = F.unix_micros("window_start")
    event_micros = F.unix_micros("event_time")
    end = start + label_micros(labels)
    boundary_panes = F.explode(
        F.array(floor_div(start, to_micros(slide)), floor_div(end, to_micros(slide)))
    )
    boundaries = materialise(
        windows.filter(~is_epoch_aligned("window_start", slide)).withColumn(
            "pane", boundary_panes
        ),
        "window-edges",
    )
    candidate_ticks = ticks.withColumn("pane", bucket_number("event_time", slide)).join(
        boundaries, ["pane", "symbol"]
    )
    return candidate_ticks.filter((start <= event_micros) & (event_micros < end))


def range_bounds(at: np.ndarray, ranges: Ranges) -> np.ndarray:
    """Return the start and exclusive end panes of ``ranges`` evaluated at the panes ``at``, one row per range."""
    offset_bounds = np.array(
        [(offsets.start, offsets.stop) for offsets in ranges.values()], dtype=np.int64
    ).reshape(-1, 2)
    return at + offset_bounds.T[:, :, None]


def _merged(rows: pa.Table, at: np.ndarray, ranges: Ranges) -> dict[str, pa.Array]:
    pane_moments = np.array([rows[name].to_numpy() for name in FIELDS], dtype=float)
    window_moments = merge_ranges(
        rows["pane"].to_numpy(), pane_moments, *range_bounds(at, ranges)
    )
    return {
        name: pa.StructArray.from_arrays(
            [n.astype(np.int64), mean, m2], FIELDS, mask=pa.array(n == 0)
        )
        for name, n, mean, m2 in zip(ranges, *window_moments)
    }


def _get_last_closes(
    rows: pa.Table, at: np.ndarray, ranges: Ranges
) -> dict[str, pa.Array]:
    starts, stops = np.searchsorted(rows["pane"].to_numpy(), range_bounds(at, ranges))
    return {
        name: rows["close"].take(pa.array(stop - 1, mask=start == stop))
        for name, start, stop in zip(ranges, starts, stops)
    }
