"""Price path analysis: window summaries for extreme scores and similarity search over earlier patterns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.functions.numbers import is_finite
from tickpane.functions.times import (
    bucket_number,
    bucket_start,
    floor_div,
    to_micros,
    parse_iso,
)
from tickpane.operators.anomalies import EXTREME_SCORE_THRESHOLD
from tickpane.operators.labels import has_label, label_micros
from tickpane.operators.messages import SCORE_KEY
from tickpane.operators.returns import MINUTES_PER_DAY
from tickpane.operators.skew import TimeBlocks, estimate_shuffle_partitions
from tickpane.operators.sliding import join_boundary_ticks
from tickpane.operators.ticks import get_closing_prices, filter_plausible_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import WINDOW_LABELS, MINUTE, SLIDE_DURATION

_PANES_PER_BLOCK = 60
_PATTERN_BATCH_SIZE = 512


def compute_price_context(
    documents: DataFrame, ticks: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Compute the count and OHLC (first, high, low, last) prices of plausible ticks in each extreme score's window.

    Each window combines pre-aggregated full panes with individual ticks at its boundaries.
    """
    is_extreme = (
        is_finite("zscore_price")
        & (F.abs("zscore_price") >= EXTREME_SCORE_THRESHOLD)
        & has_label(labels)
    )
    extreme_scores = documents.filter(is_extreme).withColumn(
        "window_start", parse_iso(F.col("score_time"))
    )
    windows = materialise(
        extreme_scores.filter(F.isnotnull("window_start")).drop("doc_id"),
        "extreme-scores",
    )

    time_key = F.struct("event_time", "tick_id", "price")
    price = F.col("price")
    low_key = F.struct(price, "event_time")
    high_key = F.struct((-price).alias("negated"), "event_time")
    tick_summary = {
        "n": F.lit(1),
        "first": time_key,
        "last": time_key,
        "low": low_key,
        "high": high_key,
    }
    agg_funcs = {"n": F.sum, "first": F.min, "last": F.max, "low": F.min, "high": F.min}
    summary_aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    plausible_ticks = filter_plausible_ticks(ticks)
    n_partitions = estimate_shuffle_partitions(ticks)
    partitioned = plausible_ticks.withColumn(
        "pane", bucket_number("event_time", SLIDE_DURATION)
    ).repartition(n_partitions, "pane", "symbol")
    panes = (
        partitioned.withColumns(tick_summary)
        .groupBy("pane", "symbol")
        .agg(*summary_aggs)
    )
    partials = _summarise_full_panes(windows, panes, labels, n_partitions)
    partials = partials.union(
        join_boundary_ticks(
            windows, plausible_ticks.withColumns(tick_summary), SLIDE_DURATION, labels
        ).select(partials.columns)
    )
    return windows.join(
        partials.groupBy(*SCORE_KEY).agg(*summary_aggs), list(SCORE_KEY), "left"
    ).select(
        "symbol",
        "window_label",
        "score_time",
        "zscore_price",
        F.coalesce("n", F.lit(0)).alias("n_ticks"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        F.col("low.price").alias("low_price"),
        (-F.col("high.negated")).alias("high_price"),
        F.col("low.event_time").alias("low_time"),
        F.col("high.event_time").alias("high_time"),
    )


def compute_pattern_novelty(
    ticks: DataFrame,
    pattern_length: int = 15,
    max_age: int = 5,
    memory: int = MINUTES_PER_DAY,
    block_size: int = 8 * MINUTES_PER_DAY,
) -> DataFrame:
    """Compute each pattern's distance to the symbol's nearest earlier one: a left matrix profile (Yeh et al., 2016).

    All durations are in minutes. Prices are resampled to one per minute and forward-filled for up to ``max_age``.
    A pattern is a z-normalised, non-constant subsequence of ``pattern_length`` prices. It is compared with all
    patterns that start at most ``memory`` earlier and do not overlap it.
    """

    def compute_block_profile(
        closes: pa.Table, block_range: range
    ) -> dict[str, pa.Array]:
        starts, patterns = _extract_patterns(
            closes["bucket"].to_numpy(),
            closes["close_price"].to_numpy(),
            pattern_length,
            max_age,
        )
        query_indices = np.flatnonzero(
            (starts >= block_range.start) & (starts < block_range.stop)
        )
        lower_bounds, upper_bounds = np.searchsorted(
            starts,
            [
                starts[query_indices] - memory,
                starts[query_indices] - pattern_length + 1,
            ],
        )
        matches = _find_nearest_neighbours(
            patterns, query_indices, lower_bounds, upper_bounds
        )
        is_unmatched = lower_bounds == upper_bounds
        return {
            "start": starts[query_indices],
            "distance": pa.array(
                np.linalg.norm(patterns[query_indices] - patterns[matches], axis=1),
                mask=is_unmatched,
            ),
            "match": pa.array(starts[matches], mask=is_unmatched),
        }

    blocks = TimeBlocks(
        "bucket", block_size, look_back=memory + max_age, look_ahead=pattern_length
    )
    closes = get_closing_prices(filter_plausible_ticks(ticks), MINUTE)
    return blocks.apply(
        closes,
        compute_block_profile,
        {"start": "BIGINT", "distance": "DOUBLE", "match": "BIGINT"},
    ).select(
        "symbol",
        bucket_start(F.col("start"), MINUTE).alias("pattern_start"),
        "distance",
        bucket_start(F.col("match"), MINUTE).alias("match_start"),
    )


def _summarise_full_panes(
    windows: DataFrame, panes: DataFrame, labels: Sequence[str], n_partitions: int
) -> DataFrame:
    """Aggregate the panes fully contained in each window, returning one row per window and time block."""
    start_micros = F.unix_micros("window_start")
    pane_micros = to_micros(SLIDE_DURATION)
    first_pane = floor_div(start_micros - 1, pane_micros) + 1
    last_pane = floor_div(start_micros + label_micros(labels), pane_micros) - 1
    block_id = F.explode(
        F.sequence(
            floor_div(first_pane, _PANES_PER_BLOCK),
            floor_div(last_pane, _PANES_PER_BLOCK),
        )
    )
    window_blocks = windows.select(
        *SCORE_KEY,
        first_pane.alias("first_pane"),
        last_pane.alias("last_pane"),
        block_id.alias("block"),
    )
    pane_blocks = (
        panes.withColumn("block", floor_div(F.col("pane"), _PANES_PER_BLOCK))
        .repartition(n_partitions, "block", "symbol")
        .groupBy("block", "symbol")
        .agg(F.collect_list(F.struct(*panes.drop("symbol").columns)).alias("panes"))
    )
    # Force a sort-merge join: Spark estimates exploded rows at their pre-explode size and would broadcast them.
    joined = window_blocks.join(pane_blocks.hint("merge"), ["block", "symbol"])
    panes_in_window = F.filter(
        "panes",
        lambda pane: pane["pane"].between(F.col("first_pane"), F.col("last_pane")),
    )
    return joined.withColumn("panes", panes_in_window).select(
        *SCORE_KEY,
        F.aggregate("panes.n", F.lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n"
        ),
        F.array_min("panes.first").alias("first"),
        F.array_max("panes.last").alias("last"),
        F.array_min("panes.low").alias("low"),
        F.array_min("panes.high").alias("high"),
    )


def _extract_patterns(
    minutes: np.ndarray, closes: np.ndarray, pattern_length: int, max_age: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern start minutes and the corresponding z-normalised patterns."""
    grid = np.arange(minutes[0] + 1, minutes[-1] + max_age + pattern_length)
    prev_indices = np.searchsorted(minutes, grid) - 1
    paths = sliding_window_view(
        np.where(grid - minutes[prev_indices] <= max_age, closes[prev_indices], np.nan),
        pattern_length,
    )
    price_ranges = np.ptp(paths, axis=1)
    valid_indices = np.flatnonzero(price_ranges > 0)
    scaled = (paths[valid_indices] - paths[valid_indices, :1]) / price_ranges[
        valid_indices, None
    ]
    return grid[valid_indices], (
        scaled - scaled.mean(axis=1, keepdims=True)
    ) / scaled.std(axis=1, ddof=1, keepdims=True)


def _find_nearest_neighbours(
    patterns: np.ndarray,
    query_indices: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Return the index of each query's nearest pattern in ``[lower, upper)``. Norms are equal, so dot products suffice."""
    matches = np.empty_like(query_indices)
    for batch_start in range(0, len(query_indices), _PATTERN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _PATTERN_BATCH_SIZE)
        candidates = np.arange(lower_bounds[batch][0], upper_bounds[batch][-1] + 1)
        in_bounds = (candidates >= lower_bounds[batch, None]) & (
            candidates < upper_bounds[batch, None]
        )
        similarity = np.where(
            in_bounds, patterns[query_indices[batch]] @ patterns[candidates].T, -np.inf
        )
        matches[batch] = candidates[similarity.argmax(axis=1)]
    return matches
