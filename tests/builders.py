"""Builders for small test inputs. All symbols, prices and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickpane.sources.topics import FolderTopic

BASE_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
# The Unix epoch as an offset in seconds from BASE_TIME.
EPOCH_OFFSET_SECONDS = -int(BASE_TIME.timestamp())

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_TOPIC_COLUMNS = {"msg_offset": _ID, "arrived_at": _TIME, "msg_value": pa.binary()}
TABLE_COLUMNS = {
    "ticks": {
        "tick_id": _ID,
        "symbol": _TEXT,
        "price": _NUMBER,
        "event_time": _TIME,
        "arrived_at": _TIME,
    },
    "tick_reviews": {"review_id": _ID, "tick_id": _ID, "is_bad": pa.bool_()},
    "quote_responses": {
        "quote_id": _ID,
        "symbol": _TEXT,
        "payload": _TEXT,
        "received_at": _TIME,
    },
    "tick_messages": _TOPIC_COLUMNS,
    "stats_messages": _TOPIC_COLUMNS,
    "score_messages": _TOPIC_COLUMNS,
    "score_documents": {
        "doc_id": _TEXT,
        "score_time": _TEXT,
        "symbol": _TEXT,
        "window_label": _TEXT,
        "zscore_price": _NUMBER,
    },
    "events": {
        "event_id": _ID,
        "ts": pa.timestamp("us"),
        "event_type": _TEXT,
        "value": _NUMBER,
    },
}


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def text_at(seconds: float | None) -> str | None:
    """Return :func:`timestamp_at` in the ISO 8601 format used in messages."""
    return (
        None
        if seconds is None
        else timestamp_at(seconds)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the schema of the named feed table."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_COLUMNS[table_name], row)) for row in rows],
        pa.schema(TABLE_COLUMNS[table_name]),
    )


def write_feed(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every feed table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def make_ticks_df(spark: SparkSession, ticks: Iterable[tuple]) -> DataFrame:
    """Build ticks with no arrival delay from ``(symbol, seconds, price)`` tuples, with ids starting at 0."""
    rows = [
        (tick_id, symbol, price, timestamp_at(seconds), timestamp_at(seconds or 0))
        for tick_id, (symbol, seconds, price) in enumerate(ticks)
    ]
    return spark.createDataFrame(make_arrow_table("ticks", rows))


def make_messages_df(
    spark: SparkSession, bodies: Iterable[str | bytes | None]
) -> DataFrame:
    """Build a DataFrame of topic messages with offsets starting at 0."""
    return spark.createDataFrame(_make_messages_table(bodies, 0))


def make_tick_body(
    symbol: str | None, seconds: float | None, price: float | None
) -> str:
    return json.dumps(
        {"symbol": symbol, "price": price, "event_time": text_at(seconds)}
    )


def stats_body(symbol: str | None, seconds: float | None, *entries: tuple) -> str:
    windows = [
        dict(zip(("window", "avg_price", "std_price"), entry)) for entry in entries
    ]
    return json.dumps(
        {"timestamp": text_at(seconds), "symbol": symbol, "windows": windows}
    )


def score_body(symbol: str | None, seconds: float | None, *entries: tuple) -> str:
    scores = [dict(zip(("window", "zscore_price"), entry)) for entry in entries]
    return json.dumps(
        {"timestamp": text_at(seconds), "symbol": symbol, "zscores": scores}
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in selected_df.orderBy(selected_df.columns).toArrow().to_pylist()
    ]


def collect_message_bodies(topic: FolderTopic) -> list[dict]:
    """Return a topic's message bodies in offset order, parsed with Python's ``json`` module."""
    return [
        json.loads(body) for _, body in values(topic.read(), "msg_offset", "msg_value")
    ]


def list_data_files(directory: Path) -> set[Path]:
    """Return the relative paths of the Parquet files visible to a reader of ``directory``."""
    files = {path.relative_to(directory) for path in directory.rglob("*.parquet")}
    return {
        path for path in files if not any(part.startswith("_") for part in path.parts)
    }


class StreamInputDirectory:
    """A streaming source directory that tests write to one file at a time."""

    def __init__(self, spark: SparkSession, directory: Path) -> None:
        directory.mkdir(parents=True)
        self.path = str(directory)
        self.topic = FolderTopic(spark, self.path)
        self._n_files = self._n_rows = 0

    def land(self, table: pa.Table) -> None:
        staging_path = Path(self.path, "_landing")
        pq.write_table(table, staging_path)
        staging_path.rename(Path(self.path, f"{self._n_files}.parquet"))
        self._n_files, self._n_rows = self._n_files + 1, self._n_rows + len(table)

    def send(self, *bodies: str | bytes | None) -> None:
        self.land(_make_messages_table(bodies, self._n_rows))


def _make_messages_table(
    bodies: Iterable[str | bytes | None], start_offset: int
) -> pa.Table:
    return make_arrow_table(
        "tick_messages",
        [(offset, BASE_TIME, body) for offset, body in enumerate(bodies, start_offset)],
    )
