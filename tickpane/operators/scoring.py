"""Z-scores of ticks against window statistics computed from the same ticks."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.functions.moment_arrays import (
    merge_ranges,
    merge_runs,
    find_run_starts,
    single_prices,
    zscores_within,
)
from tickpane.functions.moments import zscore_from_moments
from tickpane.functions.times import (
    bucket_number,
    format_iso_timestamp,
    is_epoch_aligned,
)
from tickpane.operators.labels import unpivot_labels
from tickpane.operators.skew import GROUP_LIMIT, split_skewed_symbols
from tickpane.operators.sliding import (
    Ranges,
    build_pane_blocks,
    compute_pane_moments,
    range_bounds,
    aggregate_selected_windows,
)
from tickpane.operators.ticks import (
    filter_complete_ticks,
    floor_event_time,
    filter_plausible_ticks,
    filter_timed_ticks,
)
from tickpane.sources.scratch import materialise
from tickpane.windows import WINDOW_LABELS, STANDARD_WINDOWS, TICK_INTERVAL, Windows


def compute_forward_scores(
    ticks: DataFrame, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Score each tick aligned to a window start against the completed windows that start at that time.

    Returns the tick's columns with ``window_label`` and ``zscore_price``, for every window that contains
    a price. A window covers the tick and *later* ticks, so this score has look-ahead bias;
    use :func:`trailing_scores` for point-in-time scores.
    """
    is_window_start = is_epoch_aligned("event_time", windows.slide)
    panes = compute_pane_moments(
        filter_timed_ticks(ticks),
        windows.slide,
        F.bool_or(is_window_start).alias("wanted"),
    )
    joined = _join_windows(
        ticks.filter(is_window_start),
        aggregate_selected_windows(panes, windows.ahead),
        windows.slide,
    )
    score = zscore_from_moments(F.col("price"), F.col("moments")).alias("zscore_price")
    return unpivot_labels(joined, windows.labels).select(
        *ticks.columns, "window_label", score
    )


def get_max_scores(scores: DataFrame) -> DataFrame:
    """Reduce :func:`compute_forward_scores` to the maximum per symbol, ``score_time`` and label, as a store does."""
    grouped = scores.groupBy(
        "symbol", format_iso_timestamp("event_time").alias("score_time"), "window_label"
    )
    return grouped.agg(F.max("zscore_price").alias("zscore_price"))


def every_tick_scores(
    ticks: DataFrame,
    labels: tuple[str, ...] = WINDOW_LABELS,
    step: timedelta = TICK_INTERVAL,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add ``z_<label>`` to every complete tick, using forward windows that start at its floored event time."""
    return _score_ticks(
        floor_event_time(filter_complete_ticks(ticks), step),
        step,
        Windows(labels, step).ahead,
        group_limit,
    )


def trailing_scores(
    ticks: DataFrame,
    windows: Windows = STANDARD_WINDOWS,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add ``z_<label>`` to every plausible tick, using the latest windows that ended before it.

    A score is null if the window is empty.
    """
    return _score_ticks(
        filter_plausible_ticks(ticks), windows.slide, windows.behind, group_limit
    )


def _score_ticks(
    ticks: DataFrame, slide: timedelta, ranges: Ranges, group_limit: int
) -> DataFrame:
    """Score ticks block by block after a single shuffle, handling skewed symbols separately.

    A skewed symbol's block would not fit in one task, so its ticks are aggregated by pane and then joined
    to their windows. The windows are materialised first so that Spark can broadcast them if they are small.
    """
    regular_ticks, skewed_ticks = split_skewed_symbols(
        ticks, build_pane_blocks(*ranges.values()).size * slide, group_limit
    )
    score_columns = {
        f"z_{label}": zscore_from_moments(F.col("price"), F.col(label))
        for label in ranges
    }
    scored = _score_within_tasks(regular_ticks, slide, ranges).select(
        *ticks.columns, *score_columns
    )
    if skewed_ticks is None:
        return scored
    windows = materialise(
        aggregate_selected_windows(
            compute_pane_moments(skewed_ticks, slide, F.lit(True).alias("wanted")),
            ranges,
        ),
        "busy-windows",
    )
    return scored.union(
        _join_windows(skewed_ticks, windows, slide)
        .withColumns(score_columns)
        .select(scored.columns)
    )


def _join_windows(ticks: DataFrame, windows: DataFrame, slide: timedelta) -> DataFrame:
    return ticks.withColumn("pane", bucket_number("event_time", slide)).join(
        windows, ["pane", "symbol"]
    )


def _score_within_tasks(
    ticks: DataFrame, slide: timedelta, ranges: Ranges
) -> DataFrame:
    passthrough_columns = {
        name: sql_type for name, sql_type in ticks.dtypes if name != "symbol"
    }
    score_names = [f"z_{label}" for label in ranges]

    def score_block(rows: pa.Table, block_range: range) -> dict[str, pa.Array]:
        pane = rows["pane"].to_numpy()
        price = rows["price"].to_numpy()
        run_starts = find_run_starts(pane)
        block_slice = slice(
            *np.searchsorted(pane, [block_range.start, block_range.stop])
        )
        block_panes, n_ticks = np.unique(pane[block_slice], return_counts=True)
        windows = merge_ranges(
            pane[run_starts],
            merge_runs(single_prices(price), run_starts),
            *range_bounds(block_panes, ranges),
        )
        windows = windows.repeat(n_ticks, axis=-1)
        scores = [
            pa.array(score, mask=n == 0)
            for score, n in zip(zscores_within(price[block_slice], windows), windows[0])
        ]
        return {name: rows[name][block_slice] for name in passthrough_columns} | dict(
            zip(score_names, scores)
        )

    ticks_with_pane = ticks.withColumn("pane", bucket_number("event_time", slide))
    return build_pane_blocks(*ranges.values()).apply(
        ticks_with_pane,
        score_block,
        passthrough_columns | dict.fromkeys(score_names, "DOUBLE"),
    )
