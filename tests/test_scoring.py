"""Tests for batch moving statistics and z-scores, using worked examples and invariants."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    EPOCH_OFFSET_SECONDS,
    timestamp_at,
    make_ticks_df,
    values,
    list_data_files,
)
from tests.comparison import assert_same_rows
from tickpane.operators.moving_stats import compute_moving_stats
from tickpane.operators.scoring import compute_forward_scores, trailing_scores
from tickpane.operators.ticks import series_to_ticks
from tickpane.plans.statistics.late_ticks import RepairableStats
from tickpane.windows import WINDOW_LABELS, SECOND, Windows

EXAMPLE_TICKS = [
    ("A", 0, 100),
    ("A", 10, 102),
    ("A", 15.3, 104),
    ("A", 30, 110),
    ("B", 0, 50),
    ("B", 10, 50),
    ("C", 0.1, 7),
]


def generate_random_ticks(n_ticks, start_seconds, end_seconds):
    rng = random.Random(1)
    return [
        (
            rng.choice("AB"),
            rng.randrange(start_seconds, end_seconds),
            rng.uniform(90, 110),
        )
        for _ in range(n_ticks)
    ]


def test_forward_scores_match_worked_example(spark):
    scores_df = compute_forward_scores(make_ticks_df(spark, EXAMPLE_TICKS))
    actual = {
        (tick_id, label): score
        for tick_id, label, score in values(
            scores_df, "tick_id", "window_label", "zscore_price"
        )
    }
    scores_by_tick = {0: -0.925820, 1: -0.800641, 3: 0, 4: 0, 5: 0}
    expected = {
        (tick_id, label): score
        for tick_id, score in scores_by_tick.items()
        for label in WINDOW_LABELS
    } | {(0, "30s"): -1}
    assert actual == pytest.approx(expected, abs=1e-6)


def test_moving_stats_match_worked_example(spark):
    stats = values(
        compute_moving_stats(make_ticks_df(spark, EXAMPLE_TICKS)),
        "window_label",
        "n_ticks",
    )
    assert [
        sum(row_label == label for row_label, _ in stats) for label in WINDOW_LABELS
    ] == [13, 22, 94, 274, 544, 1084]
    assert sum(n_ticks for _, n_ticks in stats) == 669 * len(EXAMPLE_TICKS)


@pytest.mark.parametrize(
    "centre", [0, EPOCH_OFFSET_SECONDS], ids=["across a block edge", "across the epoch"]
)
def test_pane_aggregation_matches_spark_sliding_windows(spark, centre):
    ticks_df = make_ticks_df(
        spark, generate_random_ticks(150, centre - 200, centre + 200)
    )
    expected_df = ticks_df.groupBy(
        "symbol", F.window("event_time", "45 seconds", "5 seconds")
    ).agg(
        F.count("*").alias("n_ticks"),
        F.avg("price").alias("avg_price"),
        F.stddev("price").alias("std_price"),
    )
    expected_df = expected_df.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )
    actual_df = compute_moving_stats(ticks_df, Windows(("45s",), 5 * SECOND)).drop(
        "window_label"
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_outlier_does_not_affect_windows_that_exclude_it(spark):
    stable_ticks = [("A", second, 89_999.97) for second in range(10, 40)] + [
        ("A", 40, 89_999.98)
    ]
    stats_df = compute_moving_stats(
        make_ticks_df(spark, [("A", 0, 1e15), *stable_ticks]), Windows(("30s",))
    )
    stddev_by_start = dict(values(stats_df, "window_start", "std_price"))
    assert stddev_by_start[timestamp_at(10)] == 0
    assert stddev_by_start[timestamp_at(20)] == pytest.approx(0.01 / 21**0.5, rel=1e-7)


def test_null_price_scores_null_unless_window_has_no_variance(spark):
    ticks = [("A", 0, None), ("A", 21, 1), ("A", 41, 2), ("B", 0, None)]
    scores_df = compute_forward_scores(
        make_ticks_df(spark, ticks), Windows(("10s", "30s", "1m"))
    )
    assert values(scores_df, "symbol", "window_label", "zscore_price") == [
        ("A", "1m", None),
        ("A", "30s", 0),
    ]


def test_scores_are_invariant_to_price_shift_and_scale(spark):
    ticks_df = make_ticks_df(spark, generate_random_ticks(400, -600, 600))
    rescaled_df = ticks_df.withColumn("price", F.col("price") * 0.01 + 90_000)
    assert_same_rows(
        compute_forward_scores(rescaled_df).drop("price"),
        compute_forward_scores(ticks_df).drop("price"),
    )


def test_trailing_scores_have_no_lookahead(spark):
    ticks_df = make_ticks_df(spark, generate_random_ticks(400, -600, 600))
    before_cutoff = F.col("event_time") < F.lit(timestamp_at(123))
    assert_same_rows(
        trailing_scores(ticks_df).filter(before_cutoff),
        trailing_scores(ticks_df.filter(before_cutoff)),
    )


def test_series_to_ticks_converts_generic_time_series(spark):
    readings_df = spark.createDataFrame(
        [(7, 21, "2025-03-01 00:00:00.25")], "sensor INT, degrees INT, taken STRING"
    )
    ticks_df = series_to_ticks(readings_df, "sensor", "degrees", "taken")
    assert values(ticks_df, "symbol", "price", "event_time") == [
        ("7", 21.0, timestamp_at(0.2))
    ]


def test_merge_late_matches_full_recompute_and_writes_only_affected_windows(
    spark, tmp_path
):
    late_ticks = [
        ("A", 7300, 50.0),
        ("NEW", 7400, 1.0),
        ("A", 7300, float("inf")),
        ("B", 20_000, 3.0),
    ]
    ticks_df = make_ticks_df(spark, late_ticks + generate_random_ticks(300, 0, 9000))
    windows = Windows(("30s", "1m"))
    table = RepairableStats(spark, str(tmp_path), windows)
    tick_id = F.col("tick_id")
    table.rebuild(ticks_df.filter(tick_id >= len(late_ticks)))
    original_files = list_data_files(tmp_path)
    for late_tick_ids in ([0, 1], [2, 3], [0, 1]):
        table.merge_late(ticks_df.filter(tick_id.isin(late_tick_ids)))

    assert list_data_files(tmp_path) == original_files
    assert table.corrections().count() == 9 * 3
    for _ in range(2):
        assert_same_rows(
            table.read().drop("n_late"), compute_moving_stats(ticks_df, windows)
        )
        assert table.read().agg(F.sum("n_late")).first()[0] == 9 * len(late_ticks)
        table.compact()
