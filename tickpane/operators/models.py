"""Models trained on ticks and scores. Training is distributed; only parameters are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.moments import sample_std, has_variance
from tickpane.functions.numbers import is_finite
from tickpane.functions.times import bucket_start, parse_iso
from tickpane.operators.anomalies import pivot_scores
from tickpane.operators.sliding import aggregate_all_windows, compute_pane_moments
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import WINDOW_LABELS, MINUTE, Windows

FORECAST_INPUTS = Windows(("5m", "15m", "1h"), 5 * MINUTE)
# The chi-squared critical value for six degrees of freedom at p = 0.001.
OUTLIER_DISTANCE = 22.458
_MIN_PRICES = 5
# Columns count as linearly dependent if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


class _MultivariateStats(NamedTuple):
    """The mean vector and sample covariance matrix of a set of columns."""

    mean: np.ndarray
    covariance: np.ndarray


def forecast_volatility(
    ticks: DataFrame, train_before: datetime, feature_windows: Windows = FORECAST_INPUTS
) -> DataFrame:
    """Predict the next slide's log relative standard deviation from that of the trailing ``feature_windows``.

    Fits one least-squares model to all symbols' samples before ``train_before`` and returns predictions
    for the remaining samples. ``predicted`` is null if the fit is not unique.
    """
    pane_ranges = {**feature_windows.behind, "actual": range(1)}
    samples = aggregate_all_windows(
        compute_pane_moments(filter_plausible_ticks(ticks), feature_windows.slide),
        pane_ranges,
    ).select(
        "symbol",
        bucket_start(F.col("pane"), feature_windows.slide).alias("forecast_time"),
        *[_log_relative_std(F.col(name)).alias(name) for name in pane_ranges],
    )
    samples = materialise(samples.dropna(), "forecast-cases")
    is_training = F.col("forecast_time") < F.lit(train_before)

    mean, covariance = _compute_multivariate_stats(
        samples.filter(is_training), list(pane_ranges)
    )
    predicted = F.lit(None).cast("double")
    if _is_nonsingular(covariance[:-1, :-1]):
        coefficients = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
        predicted = _centred_weighted_sum(
            feature_windows.labels, mean, coefficients
        ) + float(mean[-1])
    return samples.filter(~is_training).select(
        "symbol", "forecast_time", "actual", predicted.alias("predicted")
    )


def cluster_volatility_regimes(
    ticks: DataFrame, bucket_duration: timedelta = 5 * MINUTE, n_regimes: int = 3
) -> DataFrame:
    """Cluster all symbols' buckets by ``spread`` and ``activity`` with k-means, numbering regimes by ascending spread.

    The features are the log relative standard deviation and the log tick count, mean-centred per symbol.
    If there are fewer distinct points than regimes, all are assigned to regime 0.
    """
    moments = F.col("moments")
    feature_cols = ["spread", "activity"]
    buckets = compute_pane_moments(
        filter_plausible_ticks(ticks), bucket_duration
    ).filter(has_variance(moments, _MIN_PRICES))
    buckets = buckets.withColumns(
        {"spread": _log_relative_std(moments), "activity": F.log(moments["n"])}
    )
    symbol_means = buckets.groupBy("symbol").agg(
        *[F.avg(axis).alias(f"usual_{axis}") for axis in feature_cols]
    )
    points = buckets.join(symbol_means, "symbol").select(
        "symbol",
        bucket_start(F.col("pane"), bucket_duration).alias("bucket_start"),
        *[(F.col(axis) - F.col(f"usual_{axis}")).alias(axis) for axis in feature_cols],
    )
    points = materialise(points, "regime-points")
    if points.select(*feature_cols).distinct().limit(n_regimes).count() < n_regimes:
        return points.withColumn("regime", F.lit(0))

    vectors = points.withColumn("features", array_to_vector(F.array(*feature_cols)))
    clustered = KMeans(k=n_regimes, maxIter=100, seed=0).fit(vectors).transform(vectors)
    cluster_spreads = (
        clustered.groupBy("prediction").agg(F.avg("spread").alias("spread")).collect()
    )
    cluster_order = [
        row["prediction"]
        for row in sorted(cluster_spreads, key=lambda row: row["spread"])
    ]
    regime = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return clustered.select(*points.columns, regime.cast("int").alias("regime"))


def detect_multivariate_outliers(
    documents: DataFrame,
    train_before: datetime,
    labels: Sequence[str] = WINDOW_LABELS,
    threshold: float = OUTLIER_DISTANCE,
) -> DataFrame:
    """Flag later score vectors by their squared Mahalanobis distance from those before ``train_before``.

    Only timestamps with a finite score for every label are included. The distance and ``is_outlier``
    are null if the covariance matrix is undefined or singular.
    """
    score_cols = [f"z_{label}" for label in labels]
    points = pivot_scores(documents.filter(is_finite("zscore_price")), labels).dropna()
    is_training = parse_iso(F.col("score_time")) < F.lit(train_before)
    points = materialise(points.withColumn("is_training", is_training), "score-points")

    mean, covariance = _compute_multivariate_stats(
        points.filter("is_training"), score_cols
    )
    distance_squared = F.lit(None).cast("double")
    if _is_nonsingular(covariance):
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        distance_squared = sum(
            _centred_weighted_sum(score_cols, mean, row) ** 2 for row in whitening
        )
    scored = points.filter(~F.col("is_training")).select(
        "symbol", "score_time", distance_squared.alias("distance_squared")
    )
    return scored.withColumn("is_outlier", F.col("distance_squared") > threshold)


def _log_relative_std(moments: Column) -> Column:
    return F.when(
        has_variance(moments, _MIN_PRICES), F.log(sample_std(moments) / moments["mean"])
    )


def _compute_multivariate_stats(
    df: DataFrame, columns: Sequence[str]
) -> _MultivariateStats:
    """Compute the means and covariances in one aggregation. Entries are NaN where there are too few rows."""

    def compute_covariance(col_a: str, col_b: str) -> Column:
        # Floating-point error must not give a constant column a non-zero covariance.
        has_constant_col = (F.min(col_a) == F.max(col_a)) | (
            F.min(col_b) == F.max(col_b)
        )
        return F.when(has_constant_col, 0.0).otherwise(
            F.covar_samp(*sorted([col_a, col_b]))
        )

    covariance_matrix = F.array(
        *[
            F.array(*[compute_covariance(col_a, col_b) for col_b in columns])
            for col_a in columns
        ]
    )
    stats_row = df.agg(
        F.array(*[F.avg(name) for name in columns]), covariance_matrix
    ).first()
    return _MultivariateStats(*(np.array(values, dtype=float) for values in stats_row))


def _is_nonsingular(covariance: np.ndarray) -> bool:
    variances = np.diag(covariance)
    if not (np.isfinite(covariance).all() and (variances > 0).all()):
        return False
    return (
        np.linalg.eigvalsh(covariance / np.sqrt(np.outer(variances, variances))).min()
        > _SINGULARITY_TOLERANCE
    )


def _centred_weighted_sum(
    columns: Sequence[str], mean: np.ndarray, weights: np.ndarray
) -> Column:
    return sum(
        (F.col(name) - float(centre)) * float(weight)
        for name, centre, weight in zip(columns, mean, weights)
    )
