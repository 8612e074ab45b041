"""Moving price quantiles."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.times import bucket_number, bucket_start
from tickpane.operators.skew import TimeBlocks
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.windows import SLIDE_DURATION, Windows

PRICE_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_WINDOWS_PER_BLOCK = 36


def compute_moving_quantiles(
    ticks: DataFrame,
    label: str = "5m",
    slide: timedelta = SLIDE_DURATION,
    quantiles: Mapping[str, float] = PRICE_BAND_QUANTILES,
    points_per_pane: int = 200,
) -> DataFrame:
    """Compute the exact tick count and the named price ``quantiles`` for every window with a plausible tick.

    Every quantile is an actual price from the window. Each pane is first downsampled to at most
    ``points_per_pane`` equally weighted prices, which keeps the rank error below
    ``n_ticks / points_per_pane``. Sampling is per pane, so a window's quantiles depend only on its own ticks.
    """
    span = Windows((label,), slide).spans[label]
    blocks = TimeBlocks("pane", _WINDOWS_PER_BLOCK * span, look_ahead=span - 1)
    quantiles = dict(quantiles)

    def compute_block_quantiles(
        points: pa.Table, block_range: range
    ) -> dict[str, ArrayLike]:
        points = points.sort_by("price")
        # Assign each point to all of its windows. A stable sort by window preserves price order within each.
        starts = (points["pane"].to_numpy() - block_range.start)[:, None] - np.arange(
            span
        )
        point_idx, pane_offset = np.nonzero((starts >= 0) & (starts < len(block_range)))
        window_idx = starts[point_idx, pane_offset].astype(
            np.min_scalar_type(len(block_range))
        )
        point_idx = point_idx[np.argsort(window_idx, kind="stable")]
        cumulative_weight = np.cumsum(points["weight"].to_numpy()[point_idx])

        window_sizes = np.bincount(window_idx)
        nonempty_windows = np.flatnonzero(window_sizes)
        weight_at_end = cumulative_weight[np.cumsum(window_sizes)[nonempty_windows] - 1]
        window_weight = np.diff(weight_at_end, prepend=0)
        result = {
            "pane": block_range.start + nonempty_windows,
            "n_ticks": window_weight // points_per_pane,
        }
        for name, probability in quantiles.items():
            target_weight = (
                weight_at_end
                - window_weight
                + np.maximum(np.ceil(probability * window_weight).astype(np.int64), 1)
            )
            result[name] = points["price"].take(
                point_idx[np.searchsorted(cumulative_weight, target_weight)]
            )
        return result

    columns = {
        "pane": "BIGINT",
        "n_ticks": "BIGINT",
        **dict.fromkeys(quantiles, "DOUBLE"),
    }
    points = _sample_weighted_points(
        filter_plausible_ticks(ticks), slide, points_per_pane
    )
    start = bucket_start(F.col("pane"), slide).alias("window_start")
    return blocks.apply(points, compute_block_quantiles, columns).select(
        "symbol", start, "n_ticks", *quantiles
    )


def _sample_weighted_points(
    ticks: DataFrame, slide: timedelta, points_per_pane: int
) -> DataFrame:
    """Sample each pane's prices at evenly spaced ranks, with at most one point per tick.

    Returns ``symbol, pane, price, weight``. Weights are integers, scaled so that one tick equals ``points_per_pane``.
    """
    midpoints = [(index + 0.5) / points_per_pane for index in range(points_per_pane)]
    panes = ticks.groupBy(
        bucket_number("event_time", slide).alias("pane"), "symbol"
    ).agg(
        F.percentile_approx("price", midpoints, 10 * points_per_pane).alias("prices"),
        F.count("*").alias("n_ticks"),
    )
    n_points = F.least("n_ticks", F.lit(points_per_pane))

    def get_sample_price(index: Column) -> Column:
        return F.get("prices", ((index + 0.5) * points_per_pane / n_points).cast("int"))

    price = F.explode(
        F.transform(F.sequence(F.lit(0), n_points - 1), get_sample_price)
    ).alias("price")
    return panes.select(
        "symbol",
        "pane",
        price,
        F.greatest("n_ticks", F.lit(points_per_pane)).alias("weight"),
    )
