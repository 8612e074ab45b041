"""Reading and writing responses and messages. The broken bodies here are made up for the tests."""

from __future__ import annotations

import itertools
import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    make_arrow_table,
    timestamp_at,
    collect_message_bodies,
    make_messages_df,
    stats_body,
    make_tick_body,
    values,
)
from tests.comparison import assert_same_rows, connect, run_reference_query
from tickpane.functions.bodies import decode_body, decode_nested_body, expand_struct
from tickpane.operators import messages
from tickpane.operators.quotes import validate_responses
from tickpane.operators.topic_health import profile_json_fields
from tickpane.plans.ingestion.queries import tick_replay_publish
from tickpane.plans.plain_sql import with_shared_ctes
from tickpane.plans.store.queries import score_store_export
from tickpane.plans.topics.queries import (
    score_topic_backfill,
    stats_topic_backfill,
    stats_topic_compact,
    topic_schema_audit,
)
from tickpane.schemas import SCORE_BODY_SCHEMA, STATS_BODY_SCHEMA, TICK_BODY_SCHEMA
from tickpane.sources.feed import Feed
from tickpane.sources.topics import FolderTopic
from tickpane.windows import WINDOW_LABELS

NULL_TICK = (None, None, None)
INVALID_TIMESTAMPS = (
    '"12:30:00"',
    '"123456"',
    '"2025-3-1 1:2:3"',
    '"2025-03-01 00:00:00 PST"',
    '"1740787200"',
    "9" * 17,
)


def make_tick_json(price="1.5", time='"2025-03-01T00:00:00.000Z"', symbol='"A"'):
    return f'{{"symbol": {symbol}, "price": {price}, "event_time": {time}}}'


TICK_CASES = {
    make_tick_json(): ("A", 1.5, BASE_TIME),
    f" {make_tick_json()}\n": ("A", 1.5, BASE_TIME),
    make_tick_json(symbol=r'"a\"\\é "'): ('a"\\é ', 1.5, BASE_TIME),
    make_tick_json(symbol='""'): ("", 1.5, BASE_TIME),
    make_tick_json("2"): ("A", 2.0, BASE_TIME),
    make_tick_json("-1E-3"): ("A", -0.001, BASE_TIME),
    make_tick_json("NaN"): ("A", math.nan, BASE_TIME),
    make_tick_json('"NaN"'): ("A", math.nan, BASE_TIME),
    make_tick_json("Infinity"): ("A", math.inf, BASE_TIME),
    make_tick_json('"-Infinity"'): ("A", -math.inf, BASE_TIME),
    **{
        make_tick_json(price): ("A", None, BASE_TIME)
        for price in ('"1.5"', '""', "null", "true", "[1]", '{"symbol": "B"}')
    },
    make_tick_json(time='"2025-03-01T07:00:00.000+07:00"'): ("A", 1.5, BASE_TIME),
    make_tick_json(time='"2025-03-01T00:00:00.000123"'): (
        "A",
        1.5,
        timestamp_at(0.000123),
    ),
    make_tick_json(time="1740787200"): ("A", 1.5, BASE_TIME),
    **{
        make_tick_json(time=time): ("A", 1.5, None)
        for time in ('"pending"', '""', "1.5", '"2025-02-30T00:00:00.000Z"')
    },
    **{make_tick_json(time=time): ("A", 1.5, None) for time in INVALID_TIMESTAMPS},
    **{
        make_tick_json(symbol=symbol): (None, 1.5, BASE_TIME)
        for symbol in ("123", "true", '{"a":1}', '["A"]')
    },
    make_tick_json() + ",{}] junk": NULL_TICK,
    '{"extra": {"price": 9}, "Price": 8, "symbol": "A"}': ("A", None, None),
    **dict.fromkeys(
        [None, "", "null", "7", "<html>", "{'symbol': 'A'}", b'{"symbol": "\xff"}'],
        NULL_TICK,
    ),
    **dict.fromkeys(
        [
            make_tick_json()[:-1],
            make_tick_json("01"),
            f"[{make_tick_json()}]",
            make_tick_json() + "x",
        ],
        NULL_TICK,
    ),
    f"{make_tick_json()},{make_tick_json()}": NULL_TICK,
}


def comparable(row):
    return tuple("NaN" if value != value else value for value in row)


def test_tick_bodies_are_decoded_field_by_field(spark):
    decoded_rows = values(
        messages.decode_ticks(make_messages_df(spark, TICK_CASES)),
        "msg_offset",
        *TICK_BODY_SCHEMA,
    )
    actual = {
        body: comparable(row[1:])
        for body, row in zip(TICK_CASES, decoded_rows, strict=True)
    }
    assert actual == {body: comparable(row) for body, row in TICK_CASES.items()}


def test_tick_fast_path_matches_json_parser(spark, medium_feed):
    messages_df = (
        Feed(spark, medium_feed)
        .tick_messages.read()
        .union(make_messages_df(spark, TICK_CASES))
    )
    parsed_df = messages_df.select(
        "msg_offset", expand_struct(decode_body(F.col("msg_value"), TICK_BODY_SCHEMA))
    )
    assert_same_rows(messages.decode_ticks(messages_df).drop("arrived_at"), parsed_df)


@pytest.mark.parametrize(
    "table, fields",
    [("stats_messages", STATS_BODY_SCHEMA), ("score_messages", SCORE_BODY_SCHEMA)],
)
def test_nested_body_fast_path_matches_general_decoder(
    spark, medium_feed, table, fields
):
    messages_df = spark.read.parquet(f"{medium_feed}/{table}.parquet")
    fast_col, general_col = (
        decode(F.col("msg_value"), fields)
        for decode in (decode_nested_body, decode_body)
    )
    assert messages_df.filter(~fast_col.eqNullSafe(general_col)).collect() == []


def test_window_start_accepts_only_iso_strings_and_epoch_seconds(spark):
    messages_df = make_messages_df(
        spark,
        [
            f'{{"timestamp": {time}, "symbol": "A"}}'
            for time in (*INVALID_TIMESTAMPS, "1740787200")
        ],
    )
    assert values(messages.decode_stats(messages_df), "window_start", "symbol") == [
        (None, "A")
    ] * 6 + [(BASE_TIME, "A")]


def test_malformed_entry_field_does_not_affect_other_fields(spark):
    entries = [("30s", "1.5", 2), ("1m", {"window": "x"}, 3), (None, 4, []), ("5m", 5)]
    messages_df = make_messages_df(
        spark,
        [
            stats_body("A", 0, *entries),
            '{"windows": [{"avg_price": "?", "window": "1h"}], "timestamp": "pending", "symbol": "B"}',
            stats_body("C", 0),
            '{"symbol": "D", "windows": null}',
            '{"symbol": "E", "windows": "none"}',
            '{"symbol": "F", "windows": [7, {"window": "1m", "avg_price": 6}]}',
        ],
    )
    columns = (
        "symbol",
        "entry_index",
        "window_start",
        "window_label",
        "avg_price",
        "std_price",
    )
    assert values(messages.explode_stats_entries(messages_df), *columns) == [
        ("A", 0, BASE_TIME, "30s", None, 2),
        ("A", 1, BASE_TIME, "1m", None, 3),
        ("A", 2, BASE_TIME, None, 4, None),
        ("A", 3, BASE_TIME, "5m", 5, None),
        ("B", 0, None, "1h", None, None),
        ("F", 0, None, None, None, None),
        ("F", 1, None, "1m", 6, None),
    ]


def test_only_incomplete_messages_retain_raw_payload(spark):
    messages_df = make_messages_df(
        spark, [make_tick_body("A", 0, -1), b"\xff", '{"price": 1}']
    )
    assert values(
        messages.validate_ticks(messages_df), "msg_offset", "status", "msg_value"
    ) == [
        (0, "ok", None),
        (1, "unreadable", b"\xff"),
        (2, "no_symbol", b'{"price": 1}'),
    ]


def test_validate_responses_returns_price_or_rejection_reason(spark):
    price_cases = {
        '"41587.60"': 41587.6,
        "7": 7,
        "1e-7": 1e-7,
        '" -1e2 "': -100,
        '"NaN"': "NaN",
        "NaN": "NaN",
    }
    price_cases |= {
        "-Infinity": -math.inf,
        "0.12345678901234568": 0.12345678901234568,
        "null": "no_price",
    }
    price_cases |= dict.fromkeys(
        ['""', '"n/a"', '"12,50"', '"inf"', "true", "[1]", '{"price": 1}'], "bad_price"
    )
    cases = {
        f'{{"symbol":"B","price":{text}}}': expected
        for text, expected in price_cases.items()
    }
    cases |= dict.fromkeys(["{}", '{"Price": 1}', '{"data": {"price": 1}}'], "no_price")
    cases |= dict.fromkeys(
        [None, "", " ", "<html>", '{"price":1', '{"price":1} x', '[{"price":1}]', "1"],
        "not_json",
    )
    cases['{"price":1},{}] junk'] = "not_json"
    responses = make_arrow_table(
        "quote_responses",
        [(quote_id, "A", payload, BASE_TIME) for quote_id, payload in enumerate(cases)],
    )
    validated_rows = values(
        validate_responses(spark.createDataFrame(responses)),
        "quote_id",
        "payload",
        "price",
        "reason",
    )
    assert {
        payload: reason or price
        for _, payload, price, reason in map(comparable, validated_rows)
    } == cases


@pytest.mark.parametrize("feed", ["small_feed", "odd_feed"])
def test_replayed_ticks_match_archive_after_decoding(spark, request, tmp_path, feed):
    data_dir = request.getfixturevalue(feed)
    topic = FolderTopic(spark, str(tmp_path))
    result_df = tick_replay_publish(spark, data_dir, topic.path)
    archive_sql = "SELECT symbol, price, make_timestamptz(t // 100000 * 100000) AS event_time FROM counted_ticks"
    expected_df = spark.createDataFrame(
        connect(data_dir).sql(with_shared_ctes(archive_sql)).to_arrow_table()
    )
    decoded_df = messages.decode_ticks(topic.read()).select(*TICK_BODY_SCHEMA)
    assert list(map(comparable, values(decoded_df))) == list(
        map(comparable, values(expected_df))
    )
    for *fields, body in values(result_df, *TICK_BODY_SCHEMA, "msg_value"):
        assert list(json.loads(body)) == list(TICK_BODY_SCHEMA)
        symbol, price, event_time = json.loads(body).values()
        assert comparable([symbol, float(price), event_time]) == comparable(fields)


@pytest.mark.parametrize("feed", ["small_feed", "odd_feed"])
def test_compaction_keeps_latest_revisions_and_is_idempotent(
    spark, request, tmp_path, feed
):
    data_dir = request.getfixturevalue(feed)
    topic = FolderTopic(spark, str(tmp_path))
    result_df = stats_topic_compact(spark, data_dir, topic.path)
    columns = [*messages.STATS_KEY, *messages.STATS_VALUES]
    latest_stats_sql = f"SELECT {', '.join(columns)} FROM last_stats SEMI JOIN window_lengths USING (window_label)"
    expected = (
        connect(data_dir).sql(with_shared_ctes(latest_stats_sql)).to_arrow_table()
    )
    assert_same_rows(
        messages.explode_stats_entries(topic.read()).select(columns), expected
    )
    assert values(messages.compact_stats(topic.read()), "msg_value") == values(
        result_df, "msg_value"
    )
    assert_well_formed(collect_message_bodies(topic), "windows")


@pytest.mark.parametrize("feed", ["small_feed", "odd_feed"])
def test_exported_scores_match_store_after_decoding(spark, request, tmp_path, feed):
    data_dir = request.getfixturevalue(feed)
    topic = FolderTopic(spark, str(tmp_path))
    score_store_export(spark, data_dir, topic.path)
    documents_df = Feed(spark, data_dir).score_documents.read().drop("doc_id")
    assert_same_rows(
        messages.explode_score_entries(topic.read()).select(documents_df.columns),
        documents_df,
    )
    assert_well_formed(collect_message_bodies(topic), "zscores")


def test_stats_backfill_publishes_every_archive_window(spark, odd_feed, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    result_df = stats_topic_backfill(spark, odd_feed, topic.path)
    expected = run_reference_query("moving_stats_backfill", odd_feed).drop_columns(
        ["window_end", "n_ticks"]
    )
    assert_same_rows(
        messages.explode_stats_entries(topic.read()).select(expected.column_names),
        expected,
    )
    assert_well_formed(collect_message_bodies(topic), "windows")
    for row in result_df.toArrow().to_pylist():
        body = json.loads(row["msg_value"])
        assert (row["symbol"], row["start_text"]) == (body["symbol"], body["timestamp"])
        entry_stat_pairs = itertools.product(body["windows"], ("avg", "std"))
        published_stats = {
            f"{stat}_{entry['window']}": entry.get(f"{stat}_price")
            for entry, stat in entry_stat_pairs
        }
        for column in result_df.columns[2:-1]:
            assert comparable([row[column]]) == comparable(
                [published_stats.get(column) and float(published_stats[column])]
            )


def test_schema_audit_counts_values_by_path_and_type(spark):
    standard_bodies = [
        stats_body("A", 0, ("1m", 1.5, 2), ("5m", -3)),
        stats_body(":1", 10, ("1h", 7, 1e-9), ("30s", 0)),
    ]
    nonstandard_body = '{"windows": 1, "windows": [[true], {"window": null}], "\\u0041 ": NaN, "symbol": "NaN"}'
    profile_df = profile_json_fields(
        {
            "stats": make_messages_df(
                spark, [*standard_bodies, nonstandard_body, None, "[]", "{} x", b"\xff"]
            )
        }
    )
    assert values(profile_df, "field_path", "value_type", "n_values", "n_messages") == [
        ("$", "object", 3, 3),
        ("$", "unreadable", 4, 4),
        ("$.A ", "number", 1, 1),
        ("$.symbol", "text", 3, 3),
        ("$.timestamp", "text", 2, 2),
        ("$.windows", "list", 3, 3),
        ("$.windows[]", "list", 1, 1),
        ("$.windows[]", "object", 5, 3),
        ("$.windows[].avg_price", "number", 4, 2),
        ("$.windows[].std_price", "number", 2, 2),
        ("$.windows[].window", "null", 1, 1),
        ("$.windows[].window", "text", 4, 2),
        ("$.windows[][]", "boolean", 1, 1),
    ]


def test_masking_standard_bodies_does_not_change_schema_audit(spark, medium_feed):
    padded_value = F.concat("msg_value", F.lit(b" "))
    topic_dfs = Feed(spark, medium_feed).all_messages()
    nonstandard_dfs = {
        name: df.withColumn("msg_value", padded_value) for name, df in topic_dfs.items()
    }
    assert_same_rows(
        topic_schema_audit(spark, medium_feed), profile_json_fields(nonstandard_dfs)
    )


def assert_well_formed(bodies, array_field):
    assert len({(body["symbol"], body["timestamp"]) for body in bodies}) == len(bodies)
    for body in bodies:
        assert list(body) == ["timestamp", "symbol", array_field]
        labels = [entry["window"] for entry in body[array_field]]
        assert labels and labels == [
            label for label in WINDOW_LABELS if label in labels
        ]
        assert all(None not in entry.values() for entry in body[array_field])
