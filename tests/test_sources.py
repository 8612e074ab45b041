"""Tests for tables, topics, score stores and scratch directories."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.builders import (
    BASE_TIME,
    make_messages_df,
    score_body,
    text_at,
    values,
    list_data_files,
)
from tickpane.operators.messages import score_documents
from tickpane.sources import scratch
from tickpane.sources.files import FileSystem
from tickpane.sources.score_stores import open_score_store
from tickpane.sources.segments import BatchId
from tickpane.sources.tables import Table
from tickpane.sources.topics import FolderTopic, open_topic

COUNTS_SCHEMA = "name STRING, n BIGINT"


def make_counts_df(spark, **counts):
    return spark.createDataFrame(list(counts.items()), COUNTS_SCHEMA).coalesce(1)


def added(stored, changes):
    return stored.union(changes).groupBy("name").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_replace_overwrites_table_for_all_readers_without_deleting_files(
    spark, tmp_path, partition_by
):
    (tmp_path / "_notes.txt").write_text("kept")
    Table(spark, str(tmp_path), COUNTS_SCHEMA, partition_by).replace(
        make_counts_df(spark, a=1, b=2)
    )
    original_files = {path.name for path in list_data_files(tmp_path)}
    Table(spark, str(tmp_path), COUNTS_SCHEMA, partition_by).replace(
        make_counts_df(spark, b=3)
    )

    assert values(spark.read.parquet(str(tmp_path)), "name", "n") == [("b", 3)]
    assert {
        path.name for path in (tmp_path / "_replaced").rglob("*.parquet")
    } == original_files
    assert (tmp_path / "_notes.txt").exists()


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_upsert_applies_each_batch_once_and_leaves_no_orphan_files(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, partition_by)
    assert values(table.read()) == []
    for batch_number, changes in [
        (0, {"a": 1, "b": 2}),
        (1, {"b": 10, "c": 5}),
        (1, {"b": 10}),
        (0, {"a": 1}),
        (2, {}),
    ]:
        table.upsert(
            make_counts_df(spark, **changes), added, BatchId("job", batch_number)
        )
    assert values(table.read()) == [("a", 1), ("b", 12), ("c", 5)]
    assert len(list(tmp_path.rglob("*.parquet"))) == len(list_data_files(tmp_path))


@pytest.mark.parametrize("moves_before_failure", range(1, 9))
def test_upsert_retry_applies_batch_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, moves_before_failure
):
    def upsert(batch_number, **changes):
        Table(spark, str(tmp_path), COUNTS_SCHEMA, ["name"]).upsert(
            make_counts_df(spark, **changes), added, BatchId("job", batch_number)
        )

    def failing_move(fs, name, target):
        if next(remaining_moves, None) is None:
            raise ConnectionError("storage is gone")
        original_move(fs, name, target)

    remaining_moves = iter(range(moves_before_failure))
    original_move = FileSystem.move
    upsert(0, a=1, b=2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "move", failing_move)
        upsert(1, b=10, c=5)
    upsert(1, b=10, c=5)
    assert values(spark.read.parquet(str(tmp_path)), "name", "n") == [
        ("a", 1),
        ("b", 12),
        ("c", 5),
    ]


def test_folder_topic_preserves_order_and_skips_duplicate_and_empty_batches(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    for batch_number, bodies in [(0, "abc"), (1, ""), (2, "de"), (2, "de")]:
        topic.publish(make_messages_df(spark, bodies), BatchId("job", batch_number))
    assert (
        b"".join(body for _, body in values(topic.read(), "msg_offset", "msg_value"))
        == b"abcde"
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_messages_are_chunked_in_offset_order(spark, tmp_path):
    chunks = FolderTopic(spark, str(tmp_path)).portions(
        make_messages_df(spark, "abcde"), 2
    )
    assert [
        [offset for (offset,) in values(chunk_df, "msg_offset")] for chunk_df in chunks
    ] == [[0, 1], [2, 3], [4]]


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    scratch_dir = scratch.create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(checkpoint_dir)
    assert scratch_dir != scratch.create_scratch_dir(spark, "test")


@pytest.fixture
def connector_calls(spark, monkeypatch):
    """Mock the Kafka and MongoDB connectors and record their calls. The hostnames are placeholders."""
    calls = []

    def fake_load(reader, **options):
        calls.append(options)
        return spark.createDataFrame(
            [(5, BASE_TIME, b"{}")], "offset BIGINT, timestamp TIMESTAMP, value BINARY"
        )

    def fake_save(writer, **options):
        calls.append(options | {"rows": writer._df.toArrow().to_pylist()})

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    return calls


def test_kafka_uri_maps_to_connector_options(spark, connector_calls):
    topic = open_topic(
        spark,
        "kafka://one:9092,two:9092/prices?startingOffsets=earliest&security.protocol=SSL",
    )
    assert values(topic.read(), "msg_offset", "arrived_at", "msg_value") == [
        (5, BASE_TIME, b"{}")
    ]
    topic.stream(max_messages=1000, skip_missing=True)
    topic.publish(
        spark.createDataFrame([("A", "{}")], "symbol STRING, msg_value STRING")
    )

    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    stream_options = {
        "startingOffsets": "earliest",
        "failOnDataLoss": False,
        "maxOffsetsPerTrigger": 1000,
    }
    assert connector_calls == [
        common_options | {"subscribe": "prices"},
        common_options | {"subscribe": "prices"} | stream_options,
        common_options
        | {"topic": "prices", "mode": "append", "rows": [{"key": "A", "value": "{}"}]},
    ]


def test_mongodb_upsert_issues_one_replace_write_per_nonempty_label(
    spark, connector_calls
):
    messages_df = make_messages_df(
        spark,
        [score_body("A|B", 0, ("1m", 1.0), ("1m", 2.0), ("1h", None), ("2h", 3.0))],
    )
    open_score_store(spark, "mongodb://host:27017/analysis").upsert(
        score_documents(messages_df)
    )

    document = {"_id": f"A\\|B|{text_at(0)}", "timestamp": text_at(0), "symbol": "A|B"}
    assert {call["collection"]: call["rows"] for call in connector_calls} == {
        "zscore-1m": [document | {"window": "1m", "zscore_price": 2.0}],
        "zscore-1h": [document | {"window": "1h", "zscore_price": None}],
    }
    assert {
        (call["format"], call["database"], call["operationType"])
        for call in connector_calls
    } == {("mongodb", "analysis", "replace")}


@pytest.mark.parametrize(
    "opener, address",
    [(open_topic, "kafka://host:9092"), (open_score_store, "mongodb://host")],
)
def test_incomplete_uris_are_rejected(spark, opener, address):
    with pytest.raises(ValueError, match="needs"):
        opener(spark, address)
