"""The tables of a recorded price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickpane import schemas
from tickpane.sources.parquet import ParquetSource
from tickpane.sources.topics import FolderTopic


class Feed:
    """A feed directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.quote_responses = ParquetSource(
            spark, f"{data_dir}/quote_responses.parquet", schemas.QUOTE_RESPONSES_SCHEMA
        )
        self.ticks = ParquetSource(
            spark, f"{data_dir}/ticks.parquet", schemas.TICKS_SCHEMA
        )
        self.tick_reviews = ParquetSource(
            spark, f"{data_dir}/tick_reviews.parquet", schemas.TICK_REVIEWS_SCHEMA
        )
        self.score_documents = ParquetSource(
            spark, f"{data_dir}/score_documents.parquet", schemas.SCORE_DOCUMENTS_SCHEMA
        )
        self.tick_messages = FolderTopic(spark, f"{data_dir}/tick_messages.parquet")
        self.stats_messages = FolderTopic(spark, f"{data_dir}/stats_messages.parquet")
        self.score_messages = FolderTopic(spark, f"{data_dir}/score_messages.parquet")

    def all_messages(self) -> dict[str, DataFrame]:
        """Return the messages of the ``price``, ``stats`` and ``score`` topics, keyed by topic name."""
        topics = {
            "price": self.tick_messages,
            "stats": self.stats_messages,
            "score": self.score_messages,
        }
        return {name: topic.read() for name, topic in topics.items()}
