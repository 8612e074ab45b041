"""Keyed tables maintained by streaming upserts: latest prices, latest statistics and price bars.

Each batch is reduced to one row per key and merged with the existing row. The merges are
order-independent, so these jobs need no watermark and never drop late rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickpane import schemas
from tickpane.operators import current
from tickpane.sources.parquet import BATCH_BYTES
from tickpane.sources.segments import BatchId
from tickpane.sources.tables import Table
from tickpane.sources.topics import Topic
from tickpane.streaming.runtime import Run
from tickpane.windows import MINUTE


def start_latest_prices(ticks: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Upsert each symbol's latest plausible tick and tick count into the table at ``path``."""
    table = Table(ticks.sparkSession, path, schemas.LATEST_PRICES_SCHEMA)
    return _start_upsert_stream(
        current.to_latest_price_rows(ticks), current.combine_prices, table, run
    )


def start_latest_stats(
    stats: Topic, path: str, run: Run, max_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Upsert each window's latest published revision and revision count into the table at ``path``."""
    revisions = current.to_latest_stats_rows(stats.stream(max_bytes=max_bytes))
    table = Table(
        revisions.sparkSession, path, schemas.LATEST_STATS_SCHEMA, time="window_start"
    )
    return _start_upsert_stream(revisions, current.combine_revisions, table, run)


def start_price_bars(
    ticks: DataFrame, path: str, run: Run, bar_duration: timedelta = MINUTE
) -> StreamingQuery:
    """Aggregate plausible ticks into OHLC bars per symbol and upsert them into the table at ``path``."""
    table = Table(ticks.sparkSession, path, schemas.PRICE_BARS_SCHEMA, time="bar_start")
    return _start_upsert_stream(
        current.to_price_bar_rows(ticks, bar_duration), current.combine_bars, table, run
    )


def _start_upsert_stream(
    stream: DataFrame, combine: Callable[[DataFrame], DataFrame], table: Table, run: Run
) -> StreamingQuery:
    def merge(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
        return combine(existing_df.unionByName(updates))

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(combine(batch_df), merge, batch_id)

    return run.for_each_batch(stream, upsert_batch)
