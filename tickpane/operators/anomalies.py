"""Anomaly reports over stored score documents: extreme scores, their timing and the number of symbols affected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.functions.bodies import expand_struct
from tickpane.functions.moments import aggregate_moments, sample_std
from tickpane.functions.numbers import is_finite
from tickpane.functions.times import (
    bucket_number,
    floor_time,
    to_micros,
    micros_between,
    parse_iso,
    utc_date,
)
from tickpane.operators.labels import has_label
from tickpane.operators.ordered import assign_run_ids
from tickpane.windows import WINDOW_LABELS, MINUTE

# A score is extreme if its absolute value is at least this threshold.
EXTREME_SCORE_THRESHOLD = 3.0
ALERT_QUANTILES = {"p95": 0.95, "p99": 0.99, "p999": 0.999}


def filter_valid_scores(documents: DataFrame) -> DataFrame:
    """Keep documents with a finite score and a parseable ``score_time``, adding the timestamp as ``instant``."""
    parsed_time = F.struct(parse_iso(F.col("score_time")).alias("instant"))
    return (
        documents.filter(is_finite("zscore_price"))
        .select("*", expand_struct(parsed_time))
        .filter(F.isnotnull("instant"))
    )


def pivot_scores(
    documents: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Pivot scores to one row per symbol and raw ``score_time`` string, with a ``z_<label>`` column per label."""
    score = F.col("zscore_price")
    columns = [
        F.max(F.when(F.col("window_label") == label, score)).alias(f"z_{label}")
        for label in labels
    ]
    return (
        documents.filter(has_label(labels))
        .groupBy("symbol", "score_time")
        .agg(*columns)
    )


def build_score_overview(
    documents: DataFrame,
    labels: Sequence[str] = WINDOW_LABELS,
    threshold: float = EXTREME_SCORE_THRESHOLD,
) -> DataFrame:
    """Extend :func:`pivot_scores` with finite and extreme score counts and the label with the largest absolute score.

    Ties are broken by order in ``labels``.
    """
    abs_scores = {
        label: F.when(is_finite(f"z_{label}"), F.abs(f"z_{label}")) for label in labels
    }
    max_abs_score = F.array_max(F.array(*abs_scores.values()))
    return pivot_scores(documents, labels).withColumns(
        {
            "n_scores": sum(
                abs_score.isNotNull().cast("int") for abs_score in abs_scores.values()
            ),
            "n_extreme": sum(
                F.when(abs_score >= threshold, 1).otherwise(0)
                for abs_score in abs_scores.values()
            ),
            "strongest_label": F.coalesce(
                *[
                    F.when(abs_score == max_abs_score, label)
                    for label, abs_score in abs_scores.items()
                ]
            ),
        }
    )


def get_top_scores(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` scores by absolute value per symbol, label and UTC day, breaking ties by earliest time."""
    rank_window = Window.partitionBy("symbol", "window_label", "score_date").orderBy(
        F.abs("zscore_price").desc(), "instant", "score_time"
    )
    # Spark also applies the limit within each input partition, so only the local top-N rows are shuffled.
    return (
        filter_valid_scores(documents)
        .withColumn("score_date", utc_date("instant"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "symbol",
            "window_label",
            "score_date",
            "place",
            "score_time",
            "zscore_price",
        )
    )


def detect_anomaly_episodes(
    documents: DataFrame,
    threshold: float = EXTREME_SCORE_THRESHOLD,
    max_gap: timedelta = MINUTE,
) -> DataFrame:
    """Sessionise extreme scores at most ``max_gap`` apart into episodes per symbol and label, each with its peak."""
    score = F.col("zscore_price")
    series_keys = ["symbol", "window_label"]
    # The minimum of this struct is the peak: largest absolute score, then earliest time, then positive sign.
    peak_sort_key = F.struct(
        (-F.abs(score)).alias("weakness"), "instant", (-score).alias("negated")
    )
    # Breaches in the same max_gap bucket always share an episode, so pre-aggregate them to shrink dense series.
    buckets = (
        filter_valid_scores(documents.filter(F.abs(score) >= threshold))
        .groupBy(bucket_number("instant", max_gap).alias("bucket"), *series_keys)
        .agg(
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            F.count("*").alias("n_breaches"),
            F.min(peak_sort_key).alias("peak"),
        )
    )
    series_window = Window.partitionBy(*series_keys).orderBy("bucket")
    is_same_episode = micros_between(
        F.lag("last").over(series_window), "first"
    ) <= to_micros(max_gap)
    return (
        assign_run_ids(buckets, series_window, is_same_episode)
        .groupBy(*series_keys, "run")
        .agg(
            F.min("first").alias("episode_start"),
            F.max("last").alias("episode_end"),
            F.sum("n_breaches").alias("n_breaches"),
            (-F.min("peak")["negated"]).alias("peak_score"),
            F.min("peak")["instant"].alias("peak_time"),
        )
        .drop("run")
    )


def compute_anomaly_breadth(
    documents: DataFrame, threshold: float = EXTREME_SCORE_THRESHOLD
) -> DataFrame:
    """Compute the number and fraction of scored symbols with an extreme score, per label and minute."""
    symbol_flags = (
        filter_valid_scores(documents)
        .groupBy(
            "window_label",
            floor_time("instant", MINUTE).alias("minute_start"),
            "symbol",
        )
        .agg(
            (F.max("zscore_price") >= threshold).alias("high"),
            (F.min("zscore_price") <= -threshold).alias("low"),
        )
    )
    return symbol_flags.groupBy("window_label", "minute_start").agg(
        F.count("*").alias("n_symbols"),
        F.count_if("high").alias("n_high"),
        F.count_if("low").alias("n_low"),
        (F.count_if(F.col("high") | F.col("low")) / F.count("*")).alias("breadth"),
    )


def compute_score_distribution(documents: DataFrame) -> DataFrame:
    """Compute score statistics and tail counts per label and symbol, per label (null symbol) and overall."""
    score = F.col("zscore_price")
    valid_score = _valid_score_or_null()
    moments = aggregate_moments(valid_score)
    aggregations = [
        F.count("*").alias("n_documents"),
        F.count_if(score.isNull() | ~is_finite(score)).alias("n_invalid"),
        F.count_if(score == 0).alias("n_zero"),
        moments["mean"].alias("avg_score"),
        sample_std(moments).alias("std_score"),
        F.count_if(F.abs(valid_score) >= 2).alias("n_beyond_2"),
        F.count_if(F.abs(valid_score) >= 3).alias("n_beyond_3"),
    ]
    # A rollup returns no grand total row for empty input, so add one explicitly.
    total_if_empty = (
        documents.limit(1).agg(*aggregations).filter(F.col("n_documents") == 0)
    )
    distribution = documents.rollup("window_label", "symbol").agg(*aggregations)
    return distribution.unionByName(total_if_empty, allowMissingColumns=True)


def compute_score_thresholds(
    documents: DataFrame,
    quantiles: Mapping[str, float] = ALERT_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate ``quantiles`` of absolute scores per label and symbol, and per label (null symbol).

    Each estimate is an observed value with a rank error of at most ``n_scores / accuracy``.
    """
    estimates = F.percentile_approx("size", list(quantiles.values()), accuracy)
    return (
        documents.select(
            "window_label", "symbol", F.abs(_valid_score_or_null()).alias("size")
        )
        .filter(F.isnotnull("size"))
        .groupingSets(
            [["window_label", "symbol"], ["window_label"]], "window_label", "symbol"
        )
        .agg(
            F.count("*").alias("n_scores"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _valid_score_or_null() -> Column:
    """Return the score if it is finite and non-zero, else null. Zero is also the sentinel for an undefined score."""
    score = F.col("zscore_price")
    return F.when(is_finite(score) & (score != 0), score)
