"""Test approximate aggregations and ML models against brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, make_arrow_table, text_at, make_ticks_df, values
from tests.comparison import assert_same_rows, connect
from tickpane.operators import bad_ticks, models
from tickpane.operators.anomalies import ALERT_QUANTILES
from tickpane.operators.feed_quality import LAG_QUANTILES
from tickpane.operators.price_paths import compute_pattern_novelty
from tickpane.operators.quantiles import PRICE_BAND_QUANTILES, compute_moving_quantiles
from tickpane.plans.feed_health.queries import (
    arrival_lag_approx,
    bad_tick_classifier,
    feed_cardinality_approx,
)
from tickpane.plans.market.queries import volatility_forecast, volatility_regimes
from tickpane.plans.plain_sql import with_shared_ctes
from tickpane.plans.statistics.queries import moving_quantiles_approx
from tickpane.plans.store.queries import multi_window_outliers, score_thresholds_approx
from tickpane.sources.feed import Feed
from tickpane.windows import WINDOW_LABELS

WINDOW_PRICES_SQL = """
    SELECT symbol, make_timestamptz(unnest(range(t // 10000000 * 10000000, t - 300000000, -10000000))) AS window_start,
           price AS number
    FROM used_ticks"""


@pytest.fixture(params=["medium_feed", "odd_feed"])
def feed(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(feed, statement):
    return connect(feed).sql(with_shared_ctes(statement))


def join_with_expected(actual, expected, join_keys):
    """Join the results one-to-one in pandas, suffixing overlapping expected columns with ``_exact``."""
    actual = actual.toArrow().to_pandas()
    expected = expected.to_arrow_table().to_pandas()
    joined_pdf = actual.merge(
        expected, on=join_keys, suffixes=("", "_exact"), validate="1:1"
    )
    assert len(actual) == len(expected) == len(joined_pdf) > 0
    return joined_pdf


def assert_quantiles(
    actual_df, reference_values, group_keys, count_col, quantiles, rank_error
):
    groups_pdf = join_with_expected(
        actual_df,
        reference_values.aggregate(
            f"{', '.join(group_keys)}, list(number ORDER BY number) AS members"
        ),
        group_keys,
    )
    for group in groups_pdf.to_dict("records"):
        sorted_values = group["members"]
        n = group[count_col]
        assert n == len(sorted_values)
        assert [group[name] for name in quantiles] == sorted(
            group[name] for name in quantiles
        )
        for name, probability in quantiles.items():
            ranks = np.flatnonzero(sorted_values == group[name]) + 1
            assert np.abs(ranks - probability * n).min() <= rank_error * n + 1
    return groups_pdf


def test_moving_quantiles(spark, feed):
    actual_df = moving_quantiles_approx(spark, feed)
    assert_quantiles(
        actual_df,
        run_reference_sql(feed, WINDOW_PRICES_SQL),
        ["symbol", "window_start"],
        "n_ticks",
        PRICE_BAND_QUANTILES,
        0.01,
    )


def test_moving_quantiles_for_high_volume_symbol(spark, tmp_path):
    event_time = F.timestamp_millis(
        (F.pow(F.rand(1), 3) * 400_000).cast("long") + 10**12
    ).alias("event_time")
    ticks_df = spark.range(300_000).select(
        F.lit("A").alias("symbol"), event_time, F.exp(F.randn(2)).alias("price")
    )
    ticks_df.write.parquet(str(tmp_path / "ticks.parquet"))
    prices = run_reference_sql(str(tmp_path), WINDOW_PRICES_SQL)
    assert_quantiles(
        compute_moving_quantiles(ticks_df),
        prices,
        ["symbol", "window_start"],
        "n_ticks",
        PRICE_BAND_QUANTILES,
        0.01,
    )


def test_moving_quantiles_are_unaffected_by_ticks_outside_window(spark):
    def make_burst_df(n_ticks, start_ms):
        event_time = F.timestamp_millis(start_ms + F.col("id") * 20 % 100_000).alias(
            "event_time"
        )
        price = (F.hash("id") % 1000 + 1000.0).alias("price")
        return spark.range(n_ticks).select(
            F.lit("A").alias("symbol"), event_time, price
        )

    baseline_df = make_burst_df(5000, 0)
    with_spike_df = compute_moving_quantiles(
        baseline_df.union(make_burst_df(250_000, 7_000_000))
    )
    before_spike_df = with_spike_df.where(F.unix_seconds("window_start") < 100)
    assert_same_rows(before_spike_df, compute_moving_quantiles(baseline_df))


def test_score_thresholds(spark, feed):
    abs_scores_sql = """
        SELECT window_label, unnest([symbol, NULL]) AS symbol, abs(zscore_price) AS number
        FROM score_documents WHERE isfinite(zscore_price) AND zscore_price <> 0"""
    actual_df = score_thresholds_approx(spark, feed)
    assert_quantiles(
        actual_df,
        run_reference_sql(feed, abs_scores_sql),
        ["window_label", "symbol"],
        "n_scores",
        ALERT_QUANTILES,
        0.0005,
    )


def test_arrival_lags(spark, feed):
    lags_sql = """
        SELECT topic, date_trunc('hour', arrived_at) AS hour_start, floor((epoch_us(arrived_at) - t) / 1000) AS number
        FROM (SELECT 'price' AS topic, arrived_at, t FROM topic_ticks
              UNION ALL SELECT 'stats', arrived_at, t FROM topic_stats
              UNION ALL SELECT 'score', arrived_at, t FROM topic_scores)
        WHERE t IS NOT NULL"""
    actual_df = arrival_lag_approx(spark, feed)
    groups_pdf = assert_quantiles(
        actual_df,
        run_reference_sql(feed, lags_sql),
        ["topic", "hour_start"],
        "n_messages",
        LAG_QUANTILES,
        0.001,
    )
    assert (groups_pdf["max_ms"] == groups_pdf["members"].map(max)).all()


def test_feed_cardinality(spark, feed):
    counts_sql = """
        SELECT grain, date_trunc(grain, event_time) AS period_start, count(*) AS n_ticks,
               count(DISTINCT symbol) AS n_symbols, count(DISTINCT (symbol, t)) AS n_tick_times,
               count(DISTINCT (symbol, price)) AS n_price_levels
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM used_ticks) GROUP BY ALL"""
    joined_pdf = join_with_expected(
        feed_cardinality_approx(spark, feed),
        run_reference_sql(feed, counts_sql),
        ["grain", "period_start"],
    )
    assert (joined_pdf["n_ticks"] == joined_pdf["n_ticks_exact"]).all()
    for name in ("n_symbols", "n_tick_times", "n_price_levels"):
        np.testing.assert_allclose(
            joined_pdf[name], joined_pdf[f"{name}_exact"], rtol=0.05
        )


def test_volatility_forecast_matches_least_squares_fit_on_training_data(spark, feed):
    volatility_sql = """
        SELECT symbol, make_timestamptz((t // 300000000 + step) * 300000000) AS forecast_time, name,
               ln(stddev_samp(price) / avg(price)) AS volatility
        FROM used_ticks, (SELECT name, unnest(range(near, far + 1)) AS step
                          FROM (VALUES ('target', 0, 0), ('a', 1, 1), ('b', 1, 3), ('c', 1, 12)) AS _(name, near, far))
        GROUP BY ALL HAVING count(*) >= 5 AND min(price) < max(price)"""
    key_cols = ["symbol", "forecast_time"]
    samples_pdf = (
        run_reference_sql(feed, volatility_sql)
        .df()
        .pivot(index=key_cols, columns="name", values="volatility")
        .dropna()
        .assign(one=1)
    )
    train_mask = samples_pdf.index.get_level_values("forecast_time") < BASE_TIME
    feature_cols = ["one", "a", "b", "c"]
    weights = np.linalg.lstsq(
        samples_pdf[train_mask][feature_cols],
        samples_pdf[train_mask]["target"],
        rcond=None,
    )[0]

    forecast_pdf = (
        volatility_forecast(spark, feed)
        .toArrow()
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    held_out_pdf = samples_pdf[~train_mask].sort_index()
    assert list(forecast_pdf.index) == list(held_out_pdf.index)
    np.testing.assert_allclose(forecast_pdf["actual"], held_out_pdf["target"])
    np.testing.assert_allclose(
        forecast_pdf["predicted"], held_out_pdf[feature_cols] @ weights
    )


def test_forecast_is_null_for_rank_deficient_features(spark):
    ticks_df = make_ticks_df(
        spark, [("A", time, 100 + time % 60) for time in range(-600, 600, 30)]
    )
    assert values(models.forecast_volatility(ticks_df, BASE_TIME), "predicted") == [
        (None,),
        (None,),
    ]


def test_volatility_regimes_are_compact_clusters_ordered_by_spread(spark, feed):
    centred_features_sql = """
        SELECT symbol, bucket_start, spread - avg(spread) OVER own AS spread,
               activity - avg(activity) OVER own AS activity
        FROM (SELECT symbol, make_timestamptz(t // 300000000 * 300000000) AS bucket_start,
                     ln(stddev_samp(price) / avg(price)) AS spread, ln(count(*)) AS activity
              FROM used_ticks GROUP BY ALL HAVING count(*) >= 5 AND min(price) < max(price))
        WINDOW own AS (PARTITION BY symbol)"""
    joined_pdf = join_with_expected(
        volatility_regimes(spark, feed),
        run_reference_sql(feed, centred_features_sql),
        ["symbol", "bucket_start"],
    )
    points = joined_pdf[["spread", "activity"]]
    np.testing.assert_allclose(
        points, joined_pdf[["spread_exact", "activity_exact"]], atol=1e-6
    )

    def compute_inertia(cluster_labels):
        return (
            ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = points.groupby(joined_pdf["regime"]).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids["spread"].is_monotonic_increasing
    )
    assert (nearest_centroid == joined_pdf["regime"]).mean() >= 0.98
    assert compute_inertia(joined_pdf["regime"]) <= compute_inertia(
        pd.qcut(points["spread"], 3, labels=False)
    )


def test_assigns_single_regime_with_too_few_distinct_points(spark):
    ticks_df = make_ticks_df(
        spark, [(symbol, time, 1 + time) for symbol in "ABCD" for time in range(5)]
    )
    assert values(models.cluster_volatility_regimes(ticks_df), "regime") == [(0,)] * 4


def test_multivariate_outliers_use_mahalanobis_distance_from_training_data(spark, feed):
    points = run_reference_sql(
        feed,
        """SELECT symbol, score_time, make_timestamptz(t) < '2025-03-01' AS earlier,
                  list(zscore_price ORDER BY length) AS scores
           FROM dated_documents JOIN window_lengths USING (window_label) GROUP BY ALL HAVING count(*) = 6""",
    )
    train_scores = np.stack(points.filter("earlier").df()["scores"])
    joined_pdf = join_with_expected(
        multi_window_outliers(spark, feed),
        points.filter("NOT earlier"),
        ["symbol", "score_time"],
    )
    deviations = np.stack(joined_pdf["scores"]) - train_scores.mean(axis=0)
    squared_distances = (
        deviations @ np.linalg.inv(np.cov(train_scores.T)) * deviations
    ).sum(axis=1)
    np.testing.assert_allclose(joined_pdf["distance_squared"], squared_distances)
    assert (joined_pdf["is_outlier"] == (squared_distances > 22.458)).all()


def test_multivariate_outliers_are_null_for_collinear_scores(spark):
    documents = [
        (text_at(time), text_at(time), "A", label, 0.1 * time * index + time % 7)
        for time in range(-200, 10, 10)
        for index, label in enumerate(WINDOW_LABELS)
    ]
    scored_df = models.detect_multivariate_outliers(
        spark.createDataFrame(make_arrow_table("score_documents", documents)), BASE_TIME
    )
    assert values(scored_df) == [("A", text_at(0), None, None)]


def test_classifier_returns_latest_label_and_probability_for_each_valid_tick(
    spark, odd_feed
):
    labels_sql = """
        SELECT tick_id, last(is_bad ORDER BY review_id) FILTER (is_bad IS NOT NULL) AS verdict
        FROM used_ticks LEFT JOIN tick_reviews USING (tick_id) GROUP BY tick_id"""
    predictions = bad_tick_classifier(spark, odd_feed).toArrow()
    assert_same_rows(
        predictions.select(["tick_id", "verdict"]),
        run_reference_sql(odd_feed, labels_sql).to_arrow_table(),
    )
    assert predictions["bad_probability"].to_pandas().between(0, 1).all()


def test_classifier_has_high_held_out_auc_without_label_leakage(spark, medium_feed):
    predictions_df = bad_tick_classifier(spark, medium_feed)
    held_out_df = predictions_df.where(F.col("event_time") >= F.lit(BASE_TIME))
    held_out_pdf = held_out_df.dropna(subset="verdict").toArrow().to_pandas()
    bad_tick_scores, good_tick_scores = (
        held_out_pdf["bad_probability"][held_out_pdf["verdict"] == label].to_numpy()
        for label in (True, False)
    )
    assert (bad_tick_scores[:, None] > good_tick_scores).mean() >= 0.95

    feed = Feed(spark, medium_feed)
    without_held_out_labels_df = bad_ticks.predict_bad_ticks(
        feed.ticks.read(),
        feed.tick_reviews.read().join(held_out_df, "tick_id", "anti"),
        BASE_TIME,
    )
    assert_same_rows(
        without_held_out_labels_df.drop("verdict"), predictions_df.drop("verdict")
    )


def test_single_class_training_labels_yield_default_probability(spark):
    ticks_df = make_ticks_df(spark, [("A", -5, 1.0), ("A", 5, 9.0)])
    reviews_df = spark.createDataFrame(
        make_arrow_table("tick_reviews", [(0, 0, False), (1, 1, True)])
    )
    assert values(
        bad_ticks.predict_bad_ticks(ticks_df, reviews_df, BASE_TIME), "bad_probability"
    ) == [(0.5,), (0.5,)]


@pytest.mark.parametrize("memory, block_size", [(1440, 10_000), (40, 25)])
def test_pattern_novelty_finds_nearest_earlier_pattern(spark, feed, memory, block_size):
    distances_sql = f"""
        WITH levels AS (
            SELECT symbol, g, arg_max(close_price, minute) AS level
            FROM (SELECT *, unnest(range(minute + 1, minute + 6)) AS g FROM minute_closes) GROUP BY ALL
        ),
        paths AS (
            SELECT symbol, g,
                   list(level) OVER (PARTITION BY symbol ORDER BY g RANGE BETWEEN 0 PRECEDING AND 14 FOLLOWING) AS path
            FROM levels
        ),
        patterns AS (
            SELECT symbol, g, [(level - list_avg(path)) / list_stddev_samp(path) FOR level IN path] AS shape
            FROM paths WHERE len(path) = 15 AND list_min(path) < list_max(path)
        )
        SELECT this.symbol, make_timestamptz(this.g * 60000000) AS pattern_start, list(earlier.g) AS candidates,
               list(list_distance(this.shape, earlier.shape)) AS distances
        FROM patterns this
        LEFT JOIN patterns earlier ON earlier.symbol = this.symbol AND this.g - earlier.g BETWEEN 15 AND {memory}
        GROUP BY ALL"""
    expected_by_key = {
        (row["symbol"], row["pattern_start"]): row
        for row in run_reference_sql(feed, distances_sql).to_arrow_table().to_pylist()
    }
    actual_rows = (
        compute_pattern_novelty(
            Feed(spark, feed).ticks.read(), memory=memory, block_size=block_size
        )
        .toArrow()
        .to_pylist()
    )
    assert len(actual_rows) == len(expected_by_key) > 0
    for row in actual_rows:
        expected_row = expected_by_key[row["symbol"], row["pattern_start"]]
        if expected_row["candidates"] == [None]:
            assert row["distance"] is row["match_start"] is None
        else:
            match_distance = expected_row["distances"][
                expected_row["candidates"].index(row["match_start"].timestamp() / 60)
            ]
            assert [row["distance"], match_distance] == pytest.approx(
                [min(expected_row["distances"])] * 2, abs=1e-5
            )
