"""Outlier-robust statistics: median-based scores and sigma clipping.

Both need all rows of a group. Normal-sized groups are processed in a single task; larger groups use
distributed aggregations that produce the same exact result.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.functions.moments import (
    round_for_threshold,
    make_moments,
    moments_from_shifted_sums,
    sample_std,
    zscore_from_moments,
)
from tickpane.functions.times import bucket_number, bucket_start
from tickpane.operators.skew import GROUP_LIMIT, apply_to_groups, split_by_group_size
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import HOUR, MINUTE

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
_SKETCH_ACCURACY = 50_000
_GROUP_KEY = ["bucket", "symbol"]


def compute_robust_scores(
    ticks: DataFrame, length: timedelta = 15 * MINUTE, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Score plausible ticks by the exact median and median absolute deviation of their symbol and bucket."""
    bucket = bucket_number("event_time", length).alias("bucket")
    prices = filter_plausible_ticks(ticks).select(bucket, "symbol", "tick_id", "price")
    regular_rows, skewed_rows = split_by_group_size(prices, _GROUP_KEY, group_limit)
    deviation = F.col("price") - F.col("median_price")

    group_window = Window.partitionBy(*_GROUP_KEY)
    with_stats = regular_rows.withColumn(
        "median_price", F.median("price").over(group_window)
    )
    with_stats = with_stats.withColumn(
        "mad", F.median(F.abs(deviation)).over(group_window)
    )
    if skewed_rows is not None:
        skewed_rows = _with_median(
            materialise(skewed_rows, "busy-buckets"), F.col("price"), "median_price"
        )
        with_stats = with_stats.unionByName(
            _with_median(skewed_rows, F.abs(deviation), "mad")
        )

    score = F.when(
        F.col("mad") > 0, _MAD_PER_SIGMA * deviation / F.col("mad")
    ).otherwise(0.0)
    start = bucket_start(F.col("bucket"), length).alias("bucket_start")
    return with_stats.select(
        "tick_id", "symbol", start, "median_price", "mad", score.alias("robust_z")
    )


def _with_median(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add each group's exact median of ``value`` without collecting the group into a single task.

    A quantile sketch brackets the median with a margin of three times its error bound. Only the count of
    values outside the bracket matters, so they are collapsed into one row on each side.
    """
    margin = 3 / _SKETCH_ACCURACY
    bracket = F.percentile_approx(
        value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    ).alias("bracket")
    brackets = materialise(rows.groupBy(*_GROUP_KEY).agg(bracket), "median-brackets")
    low = F.col("bracket")[0]
    high = F.col("bracket")[1]
    collapsed = (
        F.when(value < low, -math.inf)
        .when(value > high, math.inf)
        .otherwise(value)
        .alias("value")
    )
    counts = rows.join(brackets, _GROUP_KEY).groupBy(*_GROUP_KEY, collapsed).count()
    medians = counts.groupBy(*_GROUP_KEY).agg(
        F.percentile("value", 0.5, F.col("count")).alias(name)
    )
    return rows.join(materialise(medians, "medians"), _GROUP_KEY)


def sigma_clipped_stats(
    ticks: DataFrame,
    length: timedelta = HOUR,
    sigmas: float = 3.0,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute the mean and standard deviation per symbol and bucket, removing outliers until none remain.

    Each round removes all plausible prices more than ``sigmas`` standard deviations from the mean of the
    remaining prices. ``n_rounds`` counts the rounds that removed at least one price.
    """
    bucket = bucket_number("event_time", length).alias("bucket")
    prices = filter_plausible_ticks(ticks).select(
        bucket, "symbol", "price", F.lit(1).cast("long").alias("weight")
    )
    regular_rows, skewed_rows = split_by_group_size(prices, _GROUP_KEY, group_limit)
    if skewed_rows is not None:
        # Even a high-volume symbol has few distinct prices, so pre-aggregating usually brings it under the limit.
        price_levels = materialise(
            skewed_rows.groupBy(*_GROUP_KEY, "price").agg(F.count("*").alias("weight")),
            "price-levels",
        )
        regular_levels, skewed_rows = split_by_group_size(
            price_levels, _GROUP_KEY, group_limit
        )
        regular_rows = regular_rows.unionByName(regular_levels)

    clipped = _clip_within_tasks(regular_rows, sigmas)
    if skewed_rows is not None:
        clipped = clipped.unionByName(
            _clip_across_tasks(skewed_rows, sigmas).select(clipped.columns)
        )
    inlier_moments = F.col("kept")
    return clipped.select(
        "symbol",
        bucket_start(F.col("bucket"), length).alias("bucket_start"),
        "n_ticks",
        inlier_moments["n"].alias("n_kept"),
        "n_rounds",
        inlier_moments["mean"].alias("avg_price"),
        sample_std(inlier_moments).alias("std_price"),
    )


def _clip_within_tasks(price_levels: DataFrame, sigmas: float) -> DataFrame:
    def clip_group(rows: pa.Table) -> dict[str, list]:
        prices = rows["price"].to_numpy()
        weights = rows["weight"].to_numpy()
        n_ticks, n_rounds = weights.sum(), 0
        while True:
            n = weights.sum()
            offsets = prices - prices[0]
            mean_offset = (weights * offsets).sum() / n
            m2 = (weights * (offsets - mean_offset) ** 2).sum()
            if m2 == 0:
                break
            is_outlier = (
                np.round(np.abs(offsets - mean_offset) / math.sqrt(m2 / (n - 1)), 6)
                > sigmas
            )
            if not is_outlier.any():
                break
            prices = prices[~is_outlier]
            weights = weights[~is_outlier]
            n_rounds = n_rounds + 1
        result = {
            "n_ticks": n_ticks,
            "n_rounds": n_rounds,
            "n": n,
            "mean": prices[0] + mean_offset,
            "m2": m2,
        }
        return {name: [value] for name, value in result.items()}

    columns = {
        "n_ticks": "BIGINT",
        "n_rounds": "INT",
        "n": "BIGINT",
        "mean": "DOUBLE",
        "m2": "DOUBLE",
    }
    inlier_moments = make_moments(F.col("n"), F.col("mean"), F.col("m2")).alias("kept")
    return apply_to_groups(price_levels, _GROUP_KEY, clip_group, columns).select(
        *_GROUP_KEY, "n_ticks", "n_rounds", inlier_moments
    )


def _clip_across_tasks(price_levels: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip with one aggregation per round. A group's inliers are always its prices in ``[low, high]``."""
    price, weight = F.col("price"), F.col("weight")

    def aggregate_inliers(inliers: DataFrame) -> DataFrame:
        base_prices = inliers.groupBy(*_GROUP_KEY).agg(
            F.percentile_approx(price, 0.5, 100).alias("base")
        )
        offset = price - F.col("base")
        inlier_moments = moments_from_shifted_sums(
            F.col("base"),
            F.sum(weight),
            F.sum(weight * offset),
            F.sum(weight * offset * offset),
        )
        grouped = inliers.join(
            materialise(base_prices, "clipping-bases"), _GROUP_KEY
        ).groupBy(*_GROUP_KEY, "base")
        return grouped.agg(
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            inlier_moments.alias("kept"),
        ).drop("base")

    initial_state = {
        "n_ticks": F.col("kept.n"),
        "n_rounds": F.lit(0),
        "settled": F.lit(False),
    }
    state = materialise(
        aggregate_inliers(price_levels).withColumns(initial_state), "clipping-state"
    )
    while not (unconverged := state.filter(~F.col("settled"))).isEmpty():
        is_inlier = (
            round_for_threshold(F.abs(zscore_from_moments(price, F.col("kept"))))
            <= sigmas
        )
        inliers = price_levels.join(unconverged, _GROUP_KEY).filter(
            price.between(F.col("low"), F.col("high")) & is_inlier
        )
        previous_state = unconverged.select(
            *_GROUP_KEY, "n_ticks", "n_rounds", F.col("kept.n").alias("n_before")
        )
        was_clipped = F.col("kept.n") < F.col("n_before")
        next_state = aggregate_inliers(inliers).join(previous_state, _GROUP_KEY)
        next_state = next_state.withColumns(
            {
                "n_rounds": F.col("n_rounds") + was_clipped.cast("int"),
                "settled": ~was_clipped,
            }
        )
        state = materialise(
            state.filter("settled").unionByName(next_state.drop("n_before")),
            "clipping-state",
        )
    return state
