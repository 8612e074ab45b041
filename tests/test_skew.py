"""Tests that the skew-handling paths for hot symbols return the same results as the default paths."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_messages_df,
    stats_body,
    text_at,
    make_tick_body,
    make_ticks_df,
    values,
)
from tests.comparison import assert_same_rows, run_reference_query
from tickpane import jobs
from tickpane.operators import (
    comovement,
    feed_quality,
    robust,
    scoring,
    signals,
    skew,
    sliding,
    topic_audits,
)
from tickpane.operators.components import connected_components
from tickpane.operators.moving_stats import compute_moving_stats, time_weighted_stats
from tickpane.operators.ordered import with_preceding_max
from tickpane.operators.price_paths import compute_price_context
from tickpane.operators.published_scores import score_as_of_arrival
from tickpane.sources.feed import Feed
from tickpane.streaming.runtime import Mode, Run


@pytest.fixture
def ticks(spark, odd_feed):
    return Feed(spark, odd_feed).ticks.read().drop("arrived_at")


@pytest.mark.parametrize(
    "query, score",
    [
        ("zscore_every_tick", scoring.every_tick_scores),
        ("zscore_trailing", scoring.trailing_scores),
    ],
)
def test_scores_for_hot_symbols_match_reference(ticks, odd_feed, query, score):
    assert_same_rows(
        score(ticks, group_limit=300).drop("price"),
        run_reference_query(query, odd_feed),
    )


def test_medians_are_exact_for_skewed_buckets(ticks, odd_feed):
    assert_same_rows(
        robust.compute_robust_scores(ticks, group_limit=50),
        run_reference_query("zscore_robust", odd_feed),
    )


def test_medians_are_exact_beyond_quantile_sketch_capacity(spark):
    ticks_df = spark.range(200_000).select(
        F.col("id").alias("tick_id"),
        F.lit("A").alias("symbol"),
        F.exp(F.randn(1)).alias("price"),
    )
    ticks_df = ticks_df.withColumn("event_time", F.lit(timestamp_at(0)))
    assert_same_rows(
        robust.compute_robust_scores(ticks_df, group_limit=1000),
        robust.compute_robust_scores(ticks_df),
    )


def test_sigma_clipping_for_skewed_hours_matches_reference(ticks, odd_feed):
    clipped_df = robust.sigma_clipped_stats(ticks, group_limit=150).withColumnRenamed(
        "bucket_start", "hour_start"
    )
    assert_same_rows(clipped_df, run_reference_query("sigma_clipped_stats", odd_feed))


def test_frozen_prices_for_skewed_minutes_match_reference(ticks, odd_feed):
    assert_same_rows(
        feed_quality.detect_frozen_prices(ticks, group_limit=2),
        run_reference_query("stale_price_runs", odd_feed),
    )


def test_unaligned_window_start_reconciles_exactly_from_preaggregated_panes(
    spark, monkeypatch
):
    def merge_with_row_limit(rows, at, ranges, original_merge=sliding._merged):
        if len(rows) > 6:
            raise ValueError("a task got more than one row per pane")
        return original_merge(rows, at, ranges)

    monkeypatch.setattr(sliding, "_merged", merge_with_row_limit)
    tick_messages_df = make_messages_df(
        spark, [make_tick_body("A", step / 100, step) for step in range(6000)]
    )
    stats_messages_df = make_messages_df(
        spark,
        [stats_body("A", start, ("30s", 1.0, 1.0)) for start in (10, 12.345, 12.35)],
    )
    actual = values(
        topic_audits.reconcile_means(tick_messages_df, stats_messages_df),
        "window_start",
        "n_ticks",
        "recomputed_avg",
    )
    assert [row[1:] for row in actual] == [
        (3000, pytest.approx(mean)) for mean in (2499.5, 2734.5, 2734.5)
    ]


def test_salted_as_of_scores_match_reference(spark, odd_feed):
    feed = Feed(spark, odd_feed)
    scores_df = score_as_of_arrival(
        feed.tick_messages.read(), feed.stats_messages.read(), lane_size=40
    )
    assert_same_rows(scores_df, run_reference_query("zscore_asof_stats", odd_feed))


@pytest.mark.parametrize(
    "query, job, topics, mode",
    [
        (
            "zscore_completed_stream",
            jobs.final_scores,
            ["tick_messages"],
            Mode.CATCH_UP,
        ),
        (
            "unscored_ticks_stream",
            jobs.unscored_ticks,
            ["tick_messages", "stats_messages"],
            Mode.DRAIN,
        ),
    ],
)
def test_salted_streaming_joins_match_reference(
    spark, odd_feed, tmp_path, query, job, topics, mode
):
    output_path = str(tmp_path / "output")
    run = Run(str(tmp_path / "checkpoint"), mode)
    job(
        spark,
        *[f"{odd_feed}/{name}.parquet" for name in topics],
        output_path,
        run,
        lanes=3,
    )
    expected = run_reference_query(query, odd_feed)
    assert_same_rows(
        spark.read.parquet(output_path).select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "query, find",
    [
        ("symbol_correlations", comovement.correlated_pairs),
        ("comoving_symbol_groups", comovement.comoving_groups),
    ],
)
def test_finds_correlations_across_symbol_buckets(spark, medium_feed, query, find):
    assert_same_rows(
        find(Feed(spark, medium_feed).ticks.read(), team_size=4),
        run_reference_query(query, medium_feed),
    )


def test_symbols_with_constant_returns_are_not_correlated(spark):
    doubling_ticks = [
        (symbol, 60 * minute, 2.0**minute) for symbol in "AB" for minute in range(40)
    ]
    assert (
        comovement.correlated_pairs(make_ticks_df(spark, doubling_ticks)).collect()
        == []
    )


def test_correlation_is_numerically_stable_for_nearly_constant_returns(spark):
    rng = random.Random(1)
    noise = [rng.gauss(0, 1e-7) for _ in range(60)]
    ticks = [
        (
            symbol,
            60 * (minute - 30),
            math.exp(0.5 * minute + noise_scale * noise[minute]),
        )
        for symbol, noise_scale in (("A", 1), ("B", 2), ("C", -1))
        for minute in range(60)
    ]
    assert values(comovement.correlated_pairs(make_ticks_df(spark, ticks))) == [
        ("A", "B", 59, pytest.approx(1))
    ]


def test_ewma_scores_match_reference_across_block_boundaries(ticks, odd_feed):
    assert_same_rows(
        signals.compute_ewma_scores(ticks, block_size=7),
        run_reference_query("ewma_zscore", odd_feed),
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(199, leaf) for leaf in range(100, 130)],
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 130), 199]
    ]
    assert (
        values(connected_components(spark.createDataFrame(edges, "one INT, other INT")))
        == expected
    )


def test_running_max_across_chunks_with_unevenly_spaced_positions(spark):
    rng = random.Random(5)
    positions = [*range(-20, 150), *range(2**60, 2**60 + 50)]
    numbers = [index + rng.randrange(60) for index in range(len(positions))]
    df = spark.createDataFrame(
        list(zip(positions, numbers)), "position BIGINT, number BIGINT"
    )
    preceding_maxima = [None, *itertools.accumulate(numbers, max)]
    assert values(with_preceding_max(df, "position", "number", chunk_rows=5)) == list(
        zip(positions, numbers, preceding_maxima)
    )


def test_hash_collisions_do_not_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *keys: F.length(keys[0]).cast("long"))
    df = spark.createDataFrame(
        [("A", 1), ("B", 1), ("A", 2), ("A", 1)], "symbol STRING, block INT"
    )
    group_sizes_df = skew.apply_to_groups(
        df, ["symbol", "block"], lambda group: {"size": [len(group)]}, {"size": "INT"}
    )
    assert values(group_sizes_df) == [("A", 1, 2), ("A", 2, 1), ("B", 1, 1)]


def test_ticks_are_pruned_filtered_and_partially_aggregated_before_first_shuffle(
    ticks, capsys
):
    compute_moving_stats(ticks).explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "partial_count" in pre_shuffle_plan
    assert "IsNotNull(price)" in pre_shuffle_plan
    assert (
        "ReadSchema: struct<symbol:string,price:double,event_time:timestamp>"
        in pre_shuffle_plan
    )


def test_price_context_does_not_broadcast_exploded_windows(spark, capsys):
    window_starts = {"1h": 5.5, "30m": 600, "30s": 590}
    scores = [
        (text_at(start), text_at(start), "A", label, 4.0)
        for label, start in window_starts.items()
    ]
    rising_ticks_df = make_ticks_df(
        spark, [("A", second, second) for second in range(1, 4000)]
    )
    context_df = compute_price_context(
        spark.createDataFrame(make_arrow_table("score_documents", scores)),
        rising_ticks_df,
    )

    context_df.explain()
    broadcasts = re.findall(
        r"BroadcastExchange.*?Scan", capsys.readouterr().out, re.DOTALL
    )
    assert not any("Generate" in broadcast for broadcast in broadcasts)
    assert values(
        context_df,
        "window_label",
        "n_ticks",
        "first_price",
        "last_price",
        "low_time",
        "high_time",
    ) == [
        ("1h", 3600, 6, 3605, timestamp_at(6), timestamp_at(3605)),
        ("30m", 1800, 600, 2399, timestamp_at(600), timestamp_at(2399)),
        ("30s", 30, 590, 619, timestamp_at(590), timestamp_at(619)),
    ]


def get_shuffle_partition_counts(plan):
    """Return the partition count of each hash shuffle in the plan, last shuffle first."""
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    ]


def test_time_weighted_stats_partitions_scale_with_tick_count(
    ticks, odd_feed, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "GROUP_LIMIT", math.ceil(ticks.count() / 7))
    stats_df = time_weighted_stats(ticks)

    stats_df.explain()
    plan = capsys.readouterr().out
    assert set(get_shuffle_partition_counts(plan)) == {7}
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert_same_rows(stats_df, run_reference_query("time_weighted_stats", odd_feed))


def test_fault_count_partitions_scale_with_tick_count(
    spark, odd_feed, monkeypatch, capsys
):
    ticks_df = Feed(spark, odd_feed).ticks.read()
    monkeypatch.setattr(skew, "GROUP_LIMIT", math.ceil(ticks_df.count() / 7))
    fault_counts_df = feed_quality.count_tick_faults(ticks_df)

    fault_counts_df.explain()
    plan = capsys.readouterr().out
    assert get_shuffle_partition_counts(plan)[1:] == [7]
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert_same_rows(
        fault_counts_df, run_reference_query("tick_quality_report", odd_feed)
    )
