"""Exponentially weighted means and variances over a symbol's full history, computed block by block.

Any run of rows updates the prior state like a mixture: the prior state has weight ``memory``, and the run's own
mean and variance have the remaining weight. Mixtures compose associatively, so each block is reduced to one
mixture, a prefix scan runs over just these summaries per symbol, and each block resumes from the previous one's state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickpane.operators.skew import TimeBlocks, apply_to_groups
from tickpane.sources.scratch import materialise

BUCKETS_PER_BLOCK = 8640
_MIXTURE_SCHEMA = dict.fromkeys(("memory", "mean", "variance"), "DOUBLE")


def with_ewma_stats(
    closes: DataFrame, alpha: float, block_size: int = BUCKETS_PER_BLOCK
) -> DataFrame:
    """Add the EWMA ``mean`` and ``variance``, before and after each row, to ``symbol, bucket, close_price``.

    The mean is initialised to a symbol's first close, so on that row it is the same before and after.
    """
    blocks = TimeBlocks("bucket", block_size)

    def build_row_mixtures(rows: pa.Table) -> np.ndarray:
        prices = rows["close_price"].drop_null().to_numpy()
        return np.array(
            [np.full(len(prices), 1 - alpha), prices, np.zeros(len(prices))]
        )

    def summarise_block(rows: pa.Table, block_range: range) -> dict:
        mixtures = build_row_mixtures(rows)
        return {
            "bucket": [block_range.start],
            "first_close": mixtures[1, :1],
            **dict(zip(_MIXTURE_SCHEMA, _prefix_scan_mixtures(mixtures)[:, -1:])),
        }

    def compute_initial_states(summaries: pa.Table) -> dict:
        summaries = summaries.sort_by("bucket")
        seed_state = [0, summaries["first_close"][0].as_py(), 0]
        states = _prefix_scan_mixtures(
            np.column_stack([seed_state, _extract_mixtures(summaries)])
        )[:, :-1]
        return {"bucket": summaries["bucket"], **dict(zip(_MIXTURE_SCHEMA, states))}

    def compute_block_ewma(rows: pa.Table, block_range: range) -> dict:
        _, means, variances = _prefix_scan_mixtures(
            np.hstack([_extract_mixtures(rows), build_row_mixtures(rows)])
        )
        block_closes = rows.select(["bucket", "close_price"]).drop_null()
        states = [means[1:], variances[1:], means[:-1], variances[:-1]]
        return dict(zip(output_schema, [*block_closes.columns, *states]))

    value_columns = (
        "close_price",
        "mean",
        "variance",
        "mean_before",
        "variance_before",
    )
    output_schema = {"bucket": "BIGINT", **dict.fromkeys(value_columns, "DOUBLE")}
    closes = materialise(closes, "closes")
    summaries = blocks.apply(
        closes,
        summarise_block,
        {"bucket": "BIGINT", "first_close": "DOUBLE", **_MIXTURE_SCHEMA},
    )
    initial_states = apply_to_groups(
        summaries,
        ["symbol"],
        compute_initial_states,
        {"bucket": "BIGINT", **_MIXTURE_SCHEMA},
    )
    return blocks.apply(
        closes.unionByName(initial_states, allowMissingColumns=True),
        compute_block_ewma,
        output_schema,
    )


def _extract_mixtures(rows: pa.Table) -> np.ndarray:
    return np.array([rows[name].drop_null().to_numpy() for name in _MIXTURE_SCHEMA])


def _prefix_scan_mixtures(mixtures: np.ndarray) -> np.ndarray:
    """Return the inclusive prefix scan of the columns of ``mixtures``, using O(log n) vectorised steps."""
    prefixes, stride = mixtures.copy(), 1
    while stride < prefixes.shape[1]:
        (memory_0, mean_0, variance_0), (memory_1, mean_1, variance_1) = (
            prefixes[:, :-stride],
            prefixes[:, stride:],
        )
        memory = memory_0 * memory_1
        delta = mean_0 - mean_1
        weight_0 = (memory_1 - memory) / (1 - memory)
        variance = weight_0 * variance_0 + (1 - weight_0) * (
            variance_1 + weight_0 * delta * delta
        )
        prefixes[:, stride:] = memory, mean_1 + weight_0 * delta, variance
        stride *= 2
    return prefixes
