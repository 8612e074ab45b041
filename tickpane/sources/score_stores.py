"""Parquet and MongoDB score stores, with one keyed document collection per window label.

Documents are keyed by label, symbol and timestamp string, so keys never collide across symbols.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpane.schemas import SCORE_DOCUMENTS_SCHEMA
from tickpane.sources.tables import Table

DOCUMENT_KEY = ("window_label", "symbol", "score_time")
COLLECTION_PREFIX = "zscore-"
ID_COLUMNS = ("symbol", "score_time")


class ScoreStore(Protocol):
    """The sink interface required by the load job."""

    def upsert(self, documents_df: DataFrame) -> None:
        """Upsert ``documents_df``, which must have one row per key and include the source ``msg_offset``."""


class ParquetScoreStore:
    """A merge-on-read store partitioned by label. Upserts only append, so their cost scales with the batch size.

    Each version records its offset, and reads deduplicate by keeping the highest. An older message therefore never
    overwrites a newer one, even if batches are replayed or loaded out of order. After ``compact_every`` upserts,
    compaction drops the superseded versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = 1000
    ) -> None:
        self._table = Table(
            spark,
            path,
            f"{SCORE_DOCUMENTS_SCHEMA}, msg_offset BIGINT",
            ["window_label"],
        )
        self._compact_every = compact_every
        self._n_upserts = 0

    def restore(self, documents_df: DataFrame) -> None:
        """Overwrite the store with ``documents_df``, using null offsets so that any message supersedes these rows."""
        self._table.replace(
            documents_df.withColumn("msg_offset", F.lit(None).cast("long"))
        )

    def upsert(self, documents_df: DataFrame) -> None:
        if self._n_upserts >= self._compact_every:
            self.compact()
        self._table.append(documents_df)
        self._n_upserts += 1

    def compact(self) -> None:
        """Rewrite the store into fewer files, keeping only the latest version of each document."""
        self._table.replace(self._current().hint("rebalance", "window_label"))
        self._n_upserts = 0

    def read(self) -> DataFrame:
        """Return the current documents of all collections, or an empty DataFrame before the first load."""
        return self._current().select(*DOCUMENT_KEY, "doc_id", "zscore_price")

    def keys_before(self, offset: int) -> DataFrame:
        """Return the key of every version that is older than the message at ``offset``."""
        return (
            self._table.read()
            .filter(F.isnull("msg_offset") | (F.col("msg_offset") < offset))
            .select(*DOCUMENT_KEY)
        )

    def _current(self) -> DataFrame:
        dedup_window = Window.partitionBy(
            "score_time", "symbol", "window_label"
        ).orderBy(F.desc("msg_offset"))
        return (
            self._table.read()
            .withColumn("age", F.row_number().over(dedup_window))
            .filter(F.col("age") == 1)
        )


@dataclass(frozen=True)
class MongoScoreStore:
    """A store that writes to ``<prefix><label>`` collections through the MongoDB Spark Connector (10 or later).

    ``_id`` is the ``id_columns`` values joined by ``|``, and a write replaces any document with the same ID.
    """

    uri: str = field(repr=False)
    database: str
    collection_prefix: str = COLLECTION_PREFIX
    id_columns: tuple[str, ...] = ID_COLUMNS

    def upsert(self, documents_df: DataFrame) -> None:
        escaped_id_cols = [
            F.regexp_replace(name, r"([|\\])", r"\\$1") for name in self.id_columns
        ]
        records_df = documents_df.select(
            F.concat_ws("|", *escaped_id_cols).alias("_id"),
            F.col("score_time").alias("timestamp"),
            "symbol",
            F.col("window_label").alias("window"),
            "zscore_price",
        ).persist()
        try:
            for (label,) in records_df.select("window").distinct().collect():
                records_df.filter(F.col("window") == label).write.save(
                    format="mongodb", mode="append", **self._into(label)
                )
        finally:
            records_df.unpersist()

    def _into(self, label: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection_prefix + label,
            "operationType": "replace",
            "upsertDocument": "true",
        }


def open_score_store(
    spark: SparkSession,
    address: str,
    collection_prefix: str = COLLECTION_PREFIX,
    id_columns: tuple[str, ...] = ID_COLUMNS,
) -> ScoreStore:
    """The store at ``mongodb://host:port/database``, or else in the folder ``address``."""
    parsed_uri = urlsplit(address)
    if parsed_uri.scheme not in ("mongodb", "mongodb+srv"):
        return ParquetScoreStore(spark, address)
    database = parsed_uri.path.strip("/")
    if not database:
        raise ValueError(
            "a MongoDB address needs a database: mongodb://host:port/database"
        )
    return MongoScoreStore(address, database, collection_prefix, id_columns)
