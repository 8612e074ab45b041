"""Multi-batch tests for streaming jobs: window updates, late data, restarts and failures.

Each run restarts from the checkpoint, so these tests also verify that state survives a restart.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    EPOCH_OFFSET_SECONDS,
    StreamInputDirectory,
    make_arrow_table,
    timestamp_at,
    collect_message_bodies,
    score_body,
    stats_body,
    text_at,
    make_tick_body,
    values,
    list_data_files,
    write_feed,
)
from tests.comparison import assert_same_rows, connect, run_reference_query
from tickpane import jobs, session
from tickpane.operators.current import flag_stale_feeds
from tickpane.operators.messages import get_latest_stats
from tickpane.plans.plain_sql import with_shared_ctes
from tickpane.plans.replay import ReplayWorkspace
from tickpane.plans.scoring.queries import zscore_live_partial
from tickpane.sources.score_stores import ParquetScoreStore
from tickpane.sources.topics import FolderTopic, Start
from tickpane.streaming.feed_health import with_outages
from tickpane.streaming.load import LoadProgress
from tickpane.streaming.runtime import Mode, Run, running
from tickpane.streaming.statistics import start_statistics
from tickpane.windows import WINDOW_LABELS, MINUTE, SECOND, SLIDE_DURATION, Windows

SHORT_WINDOWS = Windows(("30s", "5m"))


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def stats_inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "stats-inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def catch_up(tmp_path):
    return Run(str(tmp_path / "checkpoint"), Mode.CATCH_UP)


@pytest.fixture
def drain(catch_up):
    return Run(catch_up.checkpoint, Mode.DRAIN)


def split_into_batches(table, n_batches):
    batch_size = -(-len(table) // n_batches)
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def read_sorted_price_messages(data_dir):
    sql = "SELECT tick_messages.* FROM tick_messages JOIN topic_ticks USING (msg_offset) ORDER BY t"
    return connect(data_dir).sql(with_shared_ctes(sql)).to_arrow_table()


@dataclass(frozen=True)
class FailAfterWriteSink(FolderTopic):
    """Sink that fails the job after writing a batch but before the checkpoint commit."""

    def publish(self, messages, batch=None):
        super().publish(messages, batch)
        raise ConnectionError("lost before the commit")


def test_extract_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, inbox, output, catch_up
):
    for quote_id, price in enumerate(['"1.5"', '"n/a"', "2"]):
        inbox.land(
            make_arrow_table(
                "quote_responses",
                [
                    (
                        quote_id,
                        "A",
                        f'{{"price":{price}}}',
                        timestamp_at(quote_id + 0.19),
                    )
                ],
            )
        )
        jobs.extract(spark, inbox.path, output, str(tmp_path / "rejects"), catch_up)
    assert [
        list(body.items())
        for body in collect_message_bodies(FolderTopic(spark, output))
    ] == [
        [("symbol", "A"), ("price", 1.5), ("event_time", text_at(0.1))],
        [("symbol", "A"), ("price", 2.0), ("event_time", text_at(2.1))],
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "rejects")), "quote_id", "reason"
    ) == [(1, "bad_price")]


def test_only_updated_windows_are_republished(spark, inbox, output, catch_up):
    for body in (
        make_tick_body("A", 0, 1),
        make_tick_body("A", 10, 3),
        make_tick_body("A", 11, None),
        make_tick_body("A", 35, 2),
    ):
        inbox.send(body)
        jobs.statistics(spark, inbox.path, output, catch_up, SHORT_WINDOWS)
    published = collect_message_bodies(FolderTopic(spark, output))
    assert len(published) == 3 * 30
    assert [
        body["windows"] for body in published if body["timestamp"] == text_at(0)
    ] == [
        [{"window": "30s", "avg_price": 1}, {"window": "5m", "avg_price": 1}],
        [
            {"window": "30s", "avg_price": 2, "std_price": 2**0.5},
            {"window": "5m", "avg_price": 2, "std_price": 2**0.5},
        ],
        [{"window": "5m", "avg_price": 2, "std_price": 1}],
    ]


def test_late_tick_updates_only_open_windows_after_failed_batch(
    spark, inbox, output, catch_up
):
    stats_topic = FolderTopic(spark, output)
    inbox.send(make_tick_body("A", 10, 1), make_tick_body("B", 40, 1))
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        start_statistics(
            inbox.topic, FailAfterWriteSink(spark, output), catch_up, SHORT_WINDOWS
        )
    start_statistics(inbox.topic, stats_topic, catch_up, SHORT_WINDOWS)
    assert stats_topic.read().count() == 2 * 30

    inbox.send(make_tick_body("A", 15, 3))
    start_statistics(inbox.topic, stats_topic, catch_up, SHORT_WINDOWS)
    latest_stats = values(
        get_latest_stats(stats_topic.read()).filter("symbol = 'A'"),
        "window_start",
        "window_label",
        "avg_price",
    )
    means = {(start, label): mean for start, label, mean in latest_stats}
    assert (
        means[timestamp_at(0), "30s"],
        means[timestamp_at(10), "30s"],
        means[timestamp_at(0), "5m"],
    ) == (1, 2, 2)


def test_invalid_event_time_does_not_close_windows(spark, inbox, output, catch_up):
    for body in (
        '{"symbol": "A", "price": 1, "event_time": "123456"}',
        make_tick_body("B", 0, 1),
    ):
        inbox.send(body)
        jobs.statistics(spark, inbox.path, output, catch_up)
    assert (
        values(get_latest_stats(FolderTopic(spark, output).read()), "symbol")
        == [("B",)] * 669
    )


def test_statistics_handles_backlog_spanning_centuries(spark, inbox, output, catch_up):
    times = [EPOCH_OFFSET_SECONDS - 10**9, 0, 10**11]
    inbox.send(*[make_tick_body("A", time, 1) for time in times])
    jobs.statistics(spark, inbox.path, output, catch_up, Windows(("10s",)))
    assert sorted(
        body["timestamp"] for body in collect_message_bodies(FolderTopic(spark, output))
    ) == list(map(text_at, times))


def test_closed_windows_are_evicted_from_state(spark, inbox, output, catch_up):
    inbox.send(
        *[make_tick_body(symbol, 1000, 1) for symbol in "ABC"],
        make_tick_body("A", 90_000, 1),
    )
    query = jobs.closed_windows(spark, inbox.path, output, catch_up, SHORT_WINDOWS)
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [4, 1]

    inbox.send(make_tick_body("B", 1000, 5), make_tick_body("A", 90_001, 1))
    jobs.closed_windows(spark, inbox.path, output, catch_up, SHORT_WINDOWS)
    assert values(spark.read.parquet(output), "n_ticks") == [(1,)] * 3 * 33


def test_alerts_match_reference_across_restarts_in_arrival_order(
    spark, tmp_path, odd_feed, inbox, output, catch_up, drain
):
    messages = pq.read_table(f"{odd_feed}/tick_messages.parquet").sort_by("arrived_at")
    late_ticks_path = f"{tmp_path}/late"
    for batch, run in zip(split_into_batches(messages, 3), [catch_up, catch_up, drain]):
        inbox.land(batch)
        jobs.alerts(
            spark, inbox.path, output, late_ticks_path, run, lateness=67 * MINUTE
        )
    assert_same_rows(
        spark.read.parquet(output), run_reference_query("price_alert_stream", odd_feed)
    )
    assert spark.read.parquet(late_ticks_path).collect() == []


def test_cooldown_survives_restart_and_late_ticks_are_quarantined(
    spark, tmp_path, inbox, output, catch_up, drain
):
    inbox.send(
        *[
            make_tick_body(symbol, time, 1 + time % 2)
            for symbol in "AB"
            for time in range(10)
        ]
    )
    inbox.send(make_tick_body("A", 15, 50), make_tick_body("C", 40, 1))
    jobs.alerts(
        spark, inbox.path, output, f"{tmp_path}/late", catch_up, lateness=10 * SECOND
    )
    assert values(spark.read.parquet(output), "symbol", "event_time") == [
        ("A", timestamp_at(15))
    ]

    second_batch = [
        make_tick_body("A", 35, 5000),
        make_tick_body("B", 29.9, 50),
        make_tick_body("B", 30, 5000),
    ]
    inbox.land(
        make_arrow_table(
            "tick_messages",
            [
                (offset, timestamp_at(41), body)
                for offset, body in enumerate(second_batch, 2**60)
            ],
        )
    )
    jobs.alerts(
        spark, inbox.path, output, f"{tmp_path}/late", drain, lateness=10 * SECOND
    )
    assert values(spark.read.parquet(output), "msg_offset", "event_time") == [
        (20, timestamp_at(15)),
        (2**60 + 2, timestamp_at(30)),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/late"), "msg_offset", "event_time"
    ) == [(2**60 + 1, timestamp_at(29.9))]


@pytest.mark.parametrize(
    "query, job, table",
    [
        ("latest_price_stream", jobs.latest_prices, "ticks"),
        ("price_bars_stream", jobs.price_bars, "ticks"),
        ("stats_latest_upsert", jobs.latest_stats, "stats_messages"),
    ],
)
def test_upserted_tables_are_independent_of_input_order(
    spark, odd_feed, inbox, output, catch_up, query, job, table
):
    rows = pq.read_table(f"{odd_feed}/{table}.parquet")
    for batch_index in range(3):
        inbox.land(rows[batch_index::3])
        job(spark, inbox.path, output, catch_up)
    actual = spark.read.parquet(output)
    expected = run_reference_query(query, odd_feed)
    actual = flag_stale_feeds(actual) if job is jobs.latest_prices else actual
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize("grid", [None, SLIDE_DURATION])
def test_stream_join_matches_buffered_rows_and_drops_late_rows(
    spark, inbox, stats_inbox, output, catch_up, drain, grid
):
    inbox.send(
        make_tick_body("A", 0, 5),
        make_tick_body("A", 10, 7),
        make_tick_body("A", 10.9, 1),
    )
    stats_inbox.send(
        stats_body("A", 0, ("1m", 1, 2)), stats_body("A", 20, ("1m", 1, None))
    )
    jobs.score(spark, inbox.path, stats_inbox.path, output, catch_up, grid=grid)
    inbox.send(make_tick_body("A", 0, 99), make_tick_body("A", 20, 3))
    stats_inbox.send(
        stats_body("A", 0, ("5m", 1, 1)),
        stats_body("A", 10, ("1h", 1, 3), ("30s", 1, 1)),
    )
    jobs.score(spark, inbox.path, stats_inbox.path, output, drain, grid=grid)

    published = sorted(
        collect_message_bodies(FolderTopic(spark, output)),
        key=lambda body: body["timestamp"],
    )
    assert [
        (body["timestamp"], [tuple(entry.values()) for entry in body["zscores"]])
        for body in published
    ] == [
        (text_at(0), [("1m", 2)]),
        (text_at(10), [("30s", 6), ("1h", 2)]),
        (text_at(20), [("1m", 0)]),
    ]


def test_tick_is_reported_unscored_only_when_stats_can_no_longer_arrive(
    spark, inbox, stats_inbox, output, catch_up, drain
):
    inbox.send(
        make_tick_body("A", 0, 1),
        make_tick_body("B", 0, 1),
        make_tick_body("B", 0.1, 1),
    )
    stats_inbox.send(stats_body("B", 0))
    jobs.unscored_ticks(spark, inbox.path, stats_inbox.path, output, catch_up)
    stats_inbox.send(stats_body("A", 0, ("1m", 1, 1)))
    jobs.unscored_ticks(spark, inbox.path, stats_inbox.path, output, drain)
    assert values(spark.read.parquet(output)) == [(1, "B", timestamp_at(0), 1.0)]


def test_load_upserts_by_offset_and_writes_only_affected_partitions(
    spark, tmp_path, inbox, output, catch_up
):
    inbox.send(
        score_body("A", 0, ("1m", 1), ("1h", 1)),
        score_body("B", 0, ("1m", 2)),
        "broken",
    )
    jobs.load(spark, inbox.path, output, catch_up)
    files_before = list_data_files(tmp_path / "output")
    inbox.send(score_body("A", 0, ("1m", 3), ("1m", None), ("2h", 4)))
    inbox.land(
        make_arrow_table(
            "score_messages", [(-1, timestamp_at(0), score_body("B", 0, ("1m", 9)))]
        )
    )
    jobs.load(spark, inbox.path, output, catch_up)
    assert files_before < list_data_files(tmp_path / "output")
    assert {
        path.parts[0] for path in files_before ^ list_data_files(tmp_path / "output")
    } == {"window_label=1m"}

    store = ParquetScoreStore(spark, output)
    expected = [("1h", "A", 1), ("1m", "A", None), ("1m", "B", 2)]
    assert values(store.read(), "window_label", "symbol", "zscore_price") == expected
    jobs.load(
        spark, inbox.path, output, catch_up.stage("from-the-start"), max_messages=2
    )
    assert values(store.read(), "window_label", "symbol", "zscore_price") == expected


def test_load_from_latest_offset_records_each_batch_once(
    spark, tmp_path, monkeypatch, inbox, output, catch_up
):
    def run_load():
        jobs.load(
            spark,
            inbox.path,
            output,
            catch_up,
            max_messages=2,
            start=Start.LATEST,
            progress=f"{tmp_path}/log",
        )

    def fail_after_second_batch(
        store, documents, original_upsert=ParquetScoreStore.upsert
    ):
        original_upsert(store, documents)
        if documents.filter("symbol = 'C'").count():
            raise ConnectionError("lost before the record")

    inbox.send(score_body("OLD", 0, ("1m", 0)))
    run_load()
    inbox.send(
        *[score_body(symbol, 0, ("1m", score)) for score, symbol in enumerate("ABAC")],
        "broken",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the record"
    ):
        patch.setattr(ParquetScoreStore, "upsert", fail_after_second_batch)
        run_load()
    run_load()
    assert values(
        ParquetScoreStore(spark, output).read(), "symbol", "zscore_price"
    ) == [("A", 2), ("B", 1), ("C", 3)]
    assert values(LoadProgress(spark, f"{tmp_path}/log").read()) == [
        (1, 1, 2, 2, 3, 2, 0, 2),
        (2, 3, 4, 2, 1, 1, 1, 3),
        (3, 5, 5, 1, 0, 0, 0, 3),
    ]


def test_max_bytes_defers_files_to_later_batches(spark, inbox, output, catch_up):
    for i in range(3):
        inbox.land(
            make_arrow_table(
                "ticks", [(i, "A", 1.0 + i, timestamp_at(i), timestamp_at(i))]
            )
        )
    query = jobs.latest_prices(spark, inbox.path, output, catch_up, max_bytes=1)
    assert query.lastProgress.batchId == 2
    assert values(spark.read.parquet(output), "price", "n_ticks") == [(3, 3)]


def test_deduplicates_across_restarts_and_rejects_restart_after_drain(
    spark, inbox, output, catch_up, drain
):
    inbox.send(
        make_tick_body("A", 0, 1),
        make_tick_body("A", 100, 1),
        make_tick_body("A", 100, 1.0),
    )
    query = jobs.deduplicate(spark, inbox.path, output, catch_up)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    inbox.send(
        make_tick_body("A", 0, 1),
        make_tick_body("A", 100, 1),
        make_tick_body("A", 100, 2),
    )
    jobs.deduplicate(spark, inbox.path, output, drain)
    assert values(spark.read.parquet(output)) == [
        ("A", timestamp_at(0), 1),
        ("A", timestamp_at(100), 1),
        ("A", timestamp_at(100), 2),
    ]
    with pytest.raises(ValueError, match="drained"):
        jobs.deduplicate(spark, inbox.path, output, catch_up)


def test_out_of_order_tick_merges_two_open_sessions(
    spark, inbox, output, catch_up, drain
):
    for times, run in (([0, 120], catch_up), ([60, 180.001], drain)):
        inbox.land(
            make_arrow_table(
                "ticks",
                [
                    (int(time), "A", None, timestamp_at(time), timestamp_at(time))
                    for time in times
                ],
            )
        )
        jobs.sessions(
            spark, inbox.path, output, run, max_gap=60 * SECOND, lateness=5 * MINUTE
        )
    assert values(with_outages(spark.read.parquet(output))) == [
        ("A", timestamp_at(0), timestamp_at(120), 3, None),
        ("A", timestamp_at(180.001), timestamp_at(180.001), 1, 60_001),
    ]


def test_many_to_many_join_emits_one_message_without_storing_pairs_in_state(
    spark, inbox, stats_inbox, output, drain
):
    inbox.send(*[make_tick_body("A", 0, tick % 30) for tick in range(60)])
    stats_inbox.send(
        *[
            stats_body("A", 0, *[(label, revision, 1) for label in WINDOW_LABELS])
            for revision in range(100)
        ]
    )
    query = jobs.score(spark, inbox.path, stats_inbox.path, output, drain)

    (message,) = collect_message_bodies(FolderTopic(spark, output))
    expected_scores = sorted(
        tick % 30 - revision for tick in range(60) for revision in range(100)
    )
    assert [tuple(entry.values()) for entry in message["zscores"]] == [
        (label, z) for label in WINDOW_LABELS for z in expected_scores
    ]
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        == 30 + 100
    )


def test_max_ticks_splits_scores_across_messages_in_ascending_order(
    spark, inbox, stats_inbox, output, drain
):
    inbox.send(*[make_tick_body("A", 0, price) for price in (9, 2, 2, 2, 2, 1, 5)])
    stats_inbox.send(stats_body("A", 0, ("1m", 0, 1)))
    jobs.score(spark, inbox.path, stats_inbox.path, output, drain, max_ticks=3)
    published = [
        [entry["zscore_price"] for entry in body["zscores"]]
        for body in collect_message_bodies(FolderTopic(spark, output))
    ]
    assert published == [[1, 2, 2], [2, 2, 5], [9]]


def test_live_scores_use_partial_window_stats(spark, tmp_path):
    prices = {0: 1, 10: 3, 21: 8, 41: 1}
    messages = [
        (offset, timestamp_at(time), make_tick_body("A", time, price))
        for offset, (time, price) in enumerate(prices.items())
    ]
    feed = write_feed(tmp_path, {"tick_messages": messages})

    live_scores = zscore_live_partial(
        spark, feed, pauses=[timestamp_at(20), timestamp_at(40)], interval=SECOND
    ).filter("window_label = '1m'")

    # The first tick is scored against prices 1 and 3 only; against the complete window it would score -0.68.
    # The second is still buffered in the join state when its window is updated from [3] to [3, 8].
    assert values(live_scores, "score_time", "zscore_price") == [
        (text_at(0), pytest.approx(-(0.5**0.5))),
        (text_at(10), pytest.approx(-(0.5**0.5))),
        (text_at(10), 0),
    ]


def test_live_replay_updates_windows_in_one_batch_with_one_partition_per_core(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(session, "runs_locally", lambda spark: False)
    replay = ReplayWorkspace(spark, "live", Mode.LIVE, SECOND / 10)
    n_cores = spark.sparkContext.defaultParallelism
    inbox.send(make_tick_body("A", 0, 1))
    with session.settings(spark, {session.SHUFFLE_PARTITIONS: str(2 * n_cores)}):
        query = start_statistics(
            inbox.topic, replay.topic("stats"), replay.run, SHORT_WINDOWS
        )
    with running([query]):
        query.processAllAvailable()

    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    assert [batch.stateOperators[0].numShufflePartitions for batch in batches] == [
        n_cores
    ]
    assert len(collect_message_bodies(replay.topic("stats"))) == 30


def test_score_accepts_padded_json_and_skips_malformed_empty_or_unmatched_stats(
    spark, inbox, stats_inbox, output, drain
):
    inbox.send(make_tick_body("A", 0, 5), make_tick_body("B", 0, 5))
    valid_body = stats_body("A", 0, ("1m", 1, 2))
    stats_inbox.send(
        valid_body,
        f" {valid_body}",
        valid_body[:-1],
        stats_body("B", 0),
        stats_body("C", 0, ("1m", 1, 2)),
        None,
    )
    jobs.score(spark, inbox.path, stats_inbox.path, output, drain)

    (message,) = collect_message_bodies(FolderTopic(spark, output))
    assert (message["symbol"], message["zscores"]) == (
        "A",
        [{"window": "1m", "zscore_price": 2}] * 2,
    )
