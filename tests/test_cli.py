"""Test the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    StreamInputDirectory,
    make_arrow_table,
    timestamp_at,
    collect_message_bodies,
    text_at,
    values,
    list_data_files,
)
from tests.comparison import assert_same_rows, connect, run_reference_query
from tickpane.cli import main
from tickpane.functions.times import format_iso_timestamp
from tickpane.jobs import JOBS
from tickpane.operators.messages import (
    SCORE_KEY,
    decode_ticks,
    explode_score_entries,
    explode_stats_entries,
)
from tickpane.operators.moving_stats import compute_moving_stats
from tickpane.operators.scoring import compute_forward_scores
from tickpane.sources.feed import Feed
from tickpane.sources.score_stores import ParquetScoreStore
from tickpane.sources.topics import FolderTopic
from tickpane.windows import MINUTE, Windows

APPLICATION_FOLDERS = ("prices", "stats", "scores", "store", "quarantine", "checkpoint")


def run_cli(*args, **options):
    main(
        [
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def assert_parquet_equals(spark, path, expected):
    assert_same_rows(
        spark.read.parquet(str(path)).select(expected.column_names), expected
    )


def assert_store_equals(spark, path, expected):
    assert_same_rows(
        ParquetScoreStore(spark, str(path)).read().select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    "name", [*[job.__name__.replace("_", "-") for job in JOBS], "query"]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"tickpane {name}" in capsys.readouterr().out


def test_application_resumes_from_checkpoint(spark, odd_feed, tmp_path):
    input_dir = StreamInputDirectory(spark, tmp_path / "responses")
    paths = {name: tmp_path / name for name in APPLICATION_FOLDERS}
    for comparison, mode in (("<", "catch-up"), (">=", "drain")):
        responses = connect(odd_feed).sql(
            f"FROM quote_responses WHERE received_at {comparison} '2025-03-01 00:20:00Z'"
        )
        input_dir.land(responses.to_arrow_table())
        run_cli("application", responses=input_dir.path, mode=mode, **paths)
    assert_store_equals(
        spark, paths["store"], run_reference_query("quotes_to_scores_stream", odd_feed)
    )

    prices_df, stats_df, scores_df = (
        FolderTopic(spark, str(paths[name])).read()
        for name in ("prices", "stats", "scores")
    )
    expected_stats_df = compute_moving_stats(decode_ticks(prices_df)).drop(
        "window_end", "n_ticks"
    )
    assert_same_rows(
        explode_stats_entries(stats_df).select(expected_stats_df.columns),
        expected_stats_df,
    )
    expected_scores_df = compute_forward_scores(decode_ticks(prices_df)).withColumn(
        "score_time", format_iso_timestamp("event_time")
    )
    assert_same_rows(
        *(
            df.select(*SCORE_KEY, "zscore_price")
            for df in (explode_score_entries(scores_df), expected_scores_df)
        )
    )


def test_application_scores_open_windows_in_update_mode(spark, tmp_path):
    input_dir = StreamInputDirectory(spark, tmp_path / "responses")
    paths = {name: tmp_path / name for name in APPLICATION_FOLDERS}
    for prices, mode in (({0: 1, 11: 3}, "catch-up"), ({21: 8}, "drain")):
        responses = [
            (time, "A", f'{{"price":{price}}}', timestamp_at(time))
            for time, price in prices.items()
        ]
        input_dir.land(make_arrow_table("quote_responses", responses))
        run_cli(
            "application",
            responses=input_dir.path,
            mode=mode,
            emit="updates",
            labels="1m",
            **paths,
        )
    revisions = [
        body
        for body in collect_message_bodies(FolderTopic(spark, str(paths["stats"])))
        if body["timestamp"] == text_at(0)
    ]
    assert [body["windows"][0]["avg_price"] for body in revisions] == [2, 4]
    stored_scores = values(
        ParquetScoreStore(spark, str(paths["store"])).read(),
        "score_time",
        "zscore_price",
    )
    assert stored_scores == [(text_at(0), pytest.approx(-(0.5**0.5)))]


def test_streaming_query_failure_stops_application(spark, tmp_path):
    paths = {name: tmp_path / name for name in (*APPLICATION_FOLDERS, "responses")}
    paths["responses"].mkdir()
    # Intentionally write an invalid Parquet file.
    (paths["responses"] / "broken.parquet").write_text("made up for the test")
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        run_cli("application", **paths)
    assert spark.streams.active == []


def test_backfill_overwrites_previous_output(spark, odd_feed, tmp_path):
    ticks = Feed(spark, odd_feed).ticks
    for labels in ("1h", "2m,10m"):
        run_cli(
            "backfill-stats",
            ticks=ticks.path,
            output=tmp_path,
            labels=labels,
            slide="1m",
        )
    assert_parquet_equals(
        spark,
        tmp_path,
        compute_moving_stats(ticks.read(), Windows(("2m", "10m"), MINUTE)).toArrow(),
    )


def test_overlapping_repairs_match_full_backfill(spark, odd_feed, tmp_path):
    archive = StreamInputDirectory(spark, tmp_path / "archive")
    table_path = tmp_path / "stats"
    ticks = pq.read_table(f"{odd_feed}/ticks.parquet")
    for batch_index, args in enumerate(
        [["backfill-stats"], ["repair-stats", "--defer"], ["repair-stats"]]
    ):
        archive.land(ticks[batch_index::3])
        run_cli(*args, ticks=archive.path, output=table_path)
    assert_parquet_equals(
        spark, table_path, run_reference_query("moving_stats_backfill", odd_feed)
    )

    files_before = list_data_files(table_path)
    run_cli("repair-stats", ticks=archive.path, output=table_path)
    for output_path, labels in (
        (table_path, "1h"),
        (archive.path, "30s,1m,5m,15m,30m,1h"),
    ):
        with pytest.raises(ValueError, match="holds no backfill"):
            run_cli(
                "repair-stats", ticks=archive.path, output=output_path, labels=labels
            )
    assert list_data_files(table_path) == files_before


def test_score_series_with_custom_columns(spark, odd_feed, tmp_path):
    columns = {"key": "event_type", "value": "value", "time": "ts"}
    run_cli(
        "score-series", series=f"{odd_feed}/events.parquet", output=tmp_path, **columns
    )
    assert_parquet_equals(
        spark, tmp_path, run_reference_query("event_series_zscore", odd_feed)
    )


def test_restore_load_and_compact_store(spark, odd_feed, tmp_path):
    store_path = tmp_path / "store"
    scores_path = f"{odd_feed}/score_messages.parquet"
    run_cli(
        "restore-store",
        documents=f"{odd_feed}/score_documents.parquet",
        output=store_path,
    )
    run_cli(
        "load",
        scores=scores_path,
        store=store_path,
        checkpoint=tmp_path / "checkpoint",
        mode="catch-up",
        max_messages=400,
    )
    assert_store_equals(
        spark, store_path, run_reference_query("score_load_stream", odd_feed)
    )
    run_cli("compact-store", output=store_path)
    assert_parquet_equals(
        spark, store_path, run_reference_query("score_load_stream", odd_feed)
    )


@pytest.mark.parametrize("name", ["quote_rejects", "score_route_counts"])
def test_query_writes_result(spark, odd_feed, tmp_path, name):
    run_cli("query", name, data=odd_feed, output=tmp_path)
    assert_parquet_equals(spark, tmp_path, run_reference_query(name, odd_feed))
