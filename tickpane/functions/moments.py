"""Mergeable price aggregates, and the statistics and z-scores derived from them.

*Moments* are a struct of ``n`` (count or total weight), ``mean`` and ``m2`` (the sum of squared
deviations from the mean); an empty set of prices is a null struct. Unlike sums of squares, moments are
numerically stable for large, nearly constant prices (Chan, Golub and LeVeque, 1983). ``m2`` is exactly 0
if all prices are equal and NaN if any price is non-finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENTS_TYPE = "STRUCT<n: BIGINT, mean: DOUBLE, m2: DOUBLE>"


def make_moments(n: Column, mean: Column, m2: Column) -> Column:
    """Build a moments struct, or null unless ``n`` is positive."""
    return F.when(n > 0, F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2")))


def aggregate_moments(price: Column | str) -> Column:
    """Aggregate a group's non-null prices into moments."""
    n = F.count(price)
    min_price = F.min(price)
    max_price = F.max(price)
    # avg and var_pop introduce rounding error on constant prices, which a z-score would amplify.
    is_constant = max_price - min_price == 0
    return make_moments(
        n,
        F.when(is_constant, min_price).otherwise(F.avg(price)),
        F.when(is_constant, 0.0).otherwise(F.var_pop(price) * n),
    )


def moments_from_shifted_sums(
    base: Column, n: Column, offset_sum: Column, squared_offset_sum: Column
) -> Column:
    """Compute moments from the weighted sums of ``price - base`` and of its square.

    ``base`` must be within the range of the prices to avoid catastrophic cancellation.
    """
    mean_shift = F.try_divide(offset_sum, n)
    return make_moments(
        n,
        base + mean_shift,
        F.greatest(squared_offset_sum - offset_sum * mean_shift, F.lit(0.0)),
    )


def coalesce_moments(moments: Column) -> Column:
    """Replace null moments with an all-zero struct, as :func:`merge_moments` expects."""
    return F.struct(
        *[
            F.coalesce(moments[name], F.lit(0)).alias(name)
            for name in ("n", "mean", "m2")
        ]
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two disjoint sets of prices. An empty set must be an all-zero struct, not null."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    mean_shift = delta * (right["n"] / F.greatest(n, F.lit(1)))
    # Subtracting infinite means gives NaN, so fall back to their sum, which is the correct mean.
    mean = F.nanvl(left["mean"] + mean_shift, left["mean"] + right["mean"])
    m2 = left["m2"] + right["m2"] + mean_shift * left["n"] * delta
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def sample_std(moments: Column) -> Column:
    """Compute the sample standard deviation from moments, or null for a single price."""
    return F.sqrt(F.try_divide(moments["m2"], moments["n"] - 1))


def moments_to_statistics(moments: Column) -> list[Column]:
    """Convert moments to the output columns ``n_ticks``, ``avg_price`` and ``std_price``."""
    return [
        moments["n"].alias("n_ticks"),
        moments["mean"].alias("avg_price"),
        sample_std(moments).alias("std_price"),
    ]


def moments_from_statistics(
    n_ticks: Column, avg_price: Column, std_price: Column
) -> Column:
    """Reconstruct moments from the output of :func:`moments_to_statistics`."""
    return make_moments(
        n_ticks,
        avg_price,
        F.coalesce(std_price * std_price * (n_ticks - 1), avg_price - avg_price),
    )


def zscore(price: Column, mean: Column, std: Column) -> Column:
    """Return ``(price - mean) / std``, or 0 where ``std`` is null or not positive. NaN propagates."""
    return F.when(std > 0, (price - mean) / std).otherwise(0.0)


def zscore_from_moments(price: Column, moments: Column) -> Column:
    """Compute the :func:`zscore` of ``price`` from a window's moments, or null for an empty window."""
    return F.when(
        moments.isNotNull(), zscore(price, moments["mean"], sample_std(moments))
    )


def has_variance(moments: Column, min_count: int) -> Column:
    """Check whether the moments cover at least ``min_count`` prices and have nonzero variance."""
    return (moments["n"] >= min_count) & (moments["m2"] > 0)


def round_for_threshold(score: Column) -> Column:
    """Round a score to six decimal places so floating-point error cannot push it across a threshold."""
    return F.rint(score * 1e6) / 1e6
