"""Find symbols with correlated one-minute returns.

All pairs are compared without materialising a row per pair. Symbols are hash-partitioned into blocks of
bounded size (the ``team`` column). Each block pair is correlated in one task using matrix multiplication,
and only the symbol pairs that meet the threshold are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickpane.functions.times import floor_div
from tickpane.operators.components import connected_components
from tickpane.operators.returns import MIN_MINUTES, MINUTES_PER_DAY, minute_returns
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.session import get_shuffle_partitions
from tickpane.sources.scratch import materialise

MIN_CORRELATION = 0.6
# Each symbol's returns are shuffled once per block, so blocks are as large as safely fits in task memory.
SYMBOLS_PER_BLOCK = 1500
_RETURNS_PER_BLOCK = 4_000_000
# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6
_PAIR_BATCH_SIZE = 512


class _CorrelatedPairs(NamedTuple):
    """The correlated symbol pairs in one block pair. ``left`` and ``right`` are indices into ``symbols``."""

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_minutes: np.ndarray
    correlation: np.ndarray


def correlated_pairs(
    ticks: DataFrame,
    threshold: float = MIN_CORRELATION,
    min_minutes: int = MIN_MINUTES,
    team_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Find pairs with a return correlation of at least ``threshold`` over ``min_minutes`` or more common minutes."""

    def correlate_block_pair(block_pair: pd.DataFrame) -> pd.DataFrame:
        edges = _find_correlated_pairs(block_pair, threshold, min_minutes)
        symbol_columns = {
            "one": edges.symbols[edges.left],
            "other": edges.symbols[edges.right],
        }
        return pd.DataFrame(
            {
                **symbol_columns,
                "n_minutes": edges.n_minutes,
                "correlation": edges.correlation,
            }
        )

    schema = "one STRING, other STRING, n_minutes BIGINT, correlation DOUBLE"
    pairs = _group_by_block_pair(ticks, min_minutes, team_size).applyInPandas(
        correlate_block_pair, schema
    )
    symbol_a = F.least("one", "other").alias("symbol_a")
    symbol_b = F.greatest("one", "other").alias("symbol_b")
    return pairs.select(symbol_a, symbol_b, "n_minutes", "correlation")


def comoving_groups(
    ticks: DataFrame,
    threshold: float = MIN_CORRELATION,
    min_minutes: int = MIN_MINUTES,
    team_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into connected components of :func:`correlated_pairs`, each labelled by its smallest symbol.

    Each block pair emits at most one row per symbol, with its degree and local component root, so the
    output is no larger than the input even when all symbols are correlated.
    """

    def find_local_components(block_pair: pd.DataFrame) -> pd.DataFrame:
        edges = _find_correlated_pairs(block_pair, threshold, min_minutes)
        degrees = np.bincount(
            np.concatenate([edges.left, edges.right]), minlength=len(edges.symbols)
        )
        members = pd.DataFrame(
            {
                "symbol": edges.symbols,
                "head": edges.symbols[_find_component_roots(edges)],
                "n_links": degrees,
            }
        )
        return members[degrees > 0]

    schema = "symbol STRING, head STRING, n_links BIGINT"
    local_components = materialise(
        _group_by_block_pair(ticks, min_minutes, team_size).applyInPandas(
            find_local_components, schema
        ),
        "links",
    )
    roots = connected_components(
        local_components.select("symbol", "head")
    ).withColumnRenamed("node", "symbol")
    members = (
        filter_plausible_ticks(ticks)
        .select("symbol", F.lit(0).alias("n_links"))
        .unionByName(local_components.drop("head"))
        .groupBy("symbol")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).count()
    group_size = (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    return members.join(non_root_counts, "group_symbol", "left").select(
        "symbol", "group_symbol", group_size, "n_links"
    )


def _group_by_block_pair(
    ticks: DataFrame, min_minutes: int, team_size: int
) -> GroupedData:
    """Group returns by block pair (``home <= away``), with one row of return arrays per symbol and day."""
    minute = F.col("minute")
    minute_of_day = F.pmod(minute, MINUTES_PER_DAY).cast("short").alias("minute")
    daily_series = (
        minute_returns(ticks)
        .groupBy("symbol", floor_div(minute, MINUTES_PER_DAY).alias("day"))
        .agg(F.collect_list(F.struct(minute_of_day, "log_return")).alias("series"))
        .select(
            "symbol",
            "day",
            F.col("series.minute").alias("minutes"),
            F.col("series.log_return").alias("returns"),
        )
    )
    daily_series = materialise(daily_series, "daily-returns")
    return_counts = daily_series.groupBy("symbol").agg(
        F.sum(F.size("minutes")).alias("n_returns")
    )
    eligible_symbols = return_counts.where(F.col("n_returns") >= min_minutes)
    n_symbols, n_returns = eligible_symbols.agg(
        F.count("*"), F.sum("n_returns")
    ).first()
    min_blocks_for_parallelism = math.sqrt(
        2 * get_shuffle_partitions(ticks.sparkSession)
    )
    n_blocks = math.ceil(
        max(
            min_blocks_for_parallelism,
            n_symbols / team_size,
            (n_returns or 0) / _RETURNS_PER_BLOCK,
        )
    )
    return (
        daily_series.join(eligible_symbols, "symbol", "left_semi")
        .withColumn("team", F.pmod(F.xxhash64("symbol"), n_blocks))
        .withColumn("opponent", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {
                "home": F.least("team", "opponent"),
                "away": F.greatest("team", "opponent"),
            }
        )
        .groupBy("home", "away")
    )


def _find_correlated_pairs(
    block_pair: pd.DataFrame, threshold: float, min_minutes: int
) -> _CorrelatedPairs:
    symbols, first_row, symbol_indices = np.unique(
        block_pair["symbol"].to_numpy(), return_index=True, return_inverse=True
    )
    block_pair = block_pair.assign(position=symbol_indices)
    left_indices, right_indices = (
        np.flatnonzero((block_pair["team"] == block_pair[side]).to_numpy()[first_row])
        for side in ("home", "away")
    )
    sums = sum(
        _compute_pearson_sums(values, mask, left_indices, right_indices)
        for values, mask in _iter_daily_matrices(block_pair)
    )
    n, _, _, sum_xx, sum_yy, _ = sums
    correlation, m2_x, m2_y = _pearson(sums)

    is_candidate = (n >= min_minutes) & (sum_xx > 0) & (sum_yy > 0)
    if np.array_equal(left_indices, right_indices):
        is_candidate = np.triu(is_candidate, 1)
    is_unstable = is_candidate & (
        (m2_x < _CANCELLATION_TOLERANCE * sum_xx)
        | (m2_y < _CANCELLATION_TOLERANCE * sum_yy)
    )
    if is_unstable.any():
        i, j = np.nonzero(is_unstable)
        correlation[i, j] = _compute_stable_correlations(
            block_pair, np.array([left_indices[i], right_indices[j]])
        )
    i, j = np.nonzero(is_candidate & (np.round(correlation, 6) >= threshold))
    return _CorrelatedPairs(
        symbols,
        left_indices[i],
        right_indices[j],
        n[i, j].astype(np.int64),
        np.minimum(correlation[i, j], 1.0),
    )


def _iter_daily_matrices(block_pair: pd.DataFrame) -> Iterator[np.ndarray]:
    """Yield each day's symbol-by-minute return matrix, stacked with a mask that is 1 where a return exists."""
    n_symbols = block_pair["position"].max() + 1
    for _, day_rows in block_pair.groupby("day"):
        row_indices = np.repeat(
            day_rows["position"].to_numpy(), day_rows["minutes"].map(len)
        )
        minutes, column_indices = np.unique(
            np.concatenate(day_rows["minutes"].to_list()), return_inverse=True
        )
        matrices = np.zeros((2, n_symbols, len(minutes)))
        (
            matrices[0, row_indices, column_indices],
            matrices[1, row_indices, column_indices],
        ) = (np.concatenate(day_rows["returns"].to_list()), 1)
        yield matrices


def _compute_pearson_sums(
    values: np.ndarray,
    mask: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the count and five Pearson sums over one day's common minutes for each left/right symbol pair."""
    x = values[left_indices]
    has_x = mask[left_indices]
    y = values[right_indices].T
    has_y = mask[right_indices].T
    return np.array(
        [has_x @ has_y, x @ has_y, has_x @ y, (x * x) @ has_y, has_x @ (y * y), x @ y]
    )


def _compute_stable_correlations(
    block_pair: pd.DataFrame, pairs: np.ndarray
) -> np.ndarray:
    """Compute the correlation for each column of symbol indices in ``pairs``, or NaN if either series is constant.

    Returns are shifted by their value at the pair's first common minute to avoid catastrophic cancellation.
    """
    shifts = np.full(pairs.shape, np.nan)
    sums = np.zeros((6, pairs.shape[1]))
    for values, mask in _iter_daily_matrices(block_pair):
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            returns, common_mask = values[pairs[:, batch]], mask[pairs[:, batch]].all(
                axis=0
            )
            first_returns = returns[
                :, np.arange(len(common_mask)), common_mask.argmax(axis=1)
            ]
            np.copyto(
                shifts[:, batch],
                first_returns,
                where=np.isnan(shifts[:, batch]) & common_mask.any(axis=1),
            )
            x, y = np.where(common_mask, returns - shifts[:, batch, None], 0)
            sums[:, batch] += [
                term.sum(axis=1) for term in (common_mask, x, y, x * x, y * y, x * y)
            ]
    return _pearson(sums)[0]


def _pearson(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Pearson correlation and each series' sum of squared deviations from the mean (M2)."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_xx - sum_x**2 / n
        m2_y = sum_yy - sum_y**2 / n
        return (sum_xy - sum_x * sum_y / n) / np.sqrt(m2_x * m2_y), m2_x, m2_y


def _find_component_roots(edges: _CorrelatedPairs) -> np.ndarray:
    """Return the smallest index in each symbol's connected component within one block pair."""
    roots = np.arange(len(edges.symbols))
    while not np.array_equal(left := roots[edges.left], right := roots[edges.right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
