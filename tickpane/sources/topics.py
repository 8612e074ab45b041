"""Message topics backed by Kafka or a directory.

Both backends are read as ``msg_offset, arrived_at, msg_value`` and accept ``symbol, msg_value`` rows, so
every job runs on either. Within a symbol, a higher offset means a later message.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from itertools import accumulate
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane import schemas
from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import ParquetSource
from tickpane.sources.scratch import cached
from tickpane.sources.segments import BatchId, SegmentFolder, row_index_in_partition

_SINGLE_TASK_MAX_MESSAGES = 50_000


class Start(Enum):
    """Where a job with a new checkpoint starts: at a topic's earliest message, or after its latest."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def starting_at(self, start: Start | None, offset_path: str) -> Topic:
        """Return the topic configured to stream from ``start``. The offset may be persisted at ``offset_path``."""

    def stream(
        self,
        max_messages: int | None = None,
        skip_missing: bool = False,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Return the messages as a streaming DataFrame. With ``skip_missing``, lost offsets are skipped.

        A consumer that sets ``max_messages`` must pass each micro-batch through :meth:`portions`. ``max_bytes``
        limits the total file size per micro-batch for directory-backed topics.
        """

    def portions(
        self, messages: DataFrame, max_messages: int | None
    ) -> Iterator[DataFrame]:
        """Split a micro-batch into chunks of at most ``max_messages``, in ascending offset order."""

    def publish(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append one message per row."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per batch ID.

    Streams start at the earliest message, or just past the offset ``after`` if it is set.
    """

    spark: SparkSession
    path: str
    after: int | None = None

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FolderTopic:
        """Ensure the directory exists, so that consumers can start before the first message."""
        FileSystem(spark, path).ensure_folder()
        return cls(spark, path)

    def read(self) -> DataFrame:
        return ParquetSource(self.spark, self.path, schemas.TOPIC_SCHEMA).read()

    def starting_at(self, start: Start | None, offset_path: str) -> FolderTopic:
        parent_dir, filename = posixpath.split(offset_path)
        fs = FileSystem(self.spark, parent_dir)
        if not fs.exists(filename):
            latest_offset = (
                self.read().agg(F.max("msg_offset")).first()[0]
                if start is Start.LATEST
                else None
            )
            fs.publish_text(filename, json.dumps(latest_offset))
        return replace(self, after=json.loads(fs.read_text(filename)))

    def stream(
        self,
        max_messages: int | None = None,
        skip_missing: bool = False,
        max_bytes: int | None = None,
    ) -> DataFrame:
        # A file stream can only read whole files, so the message limit is applied in portions().
        messages = ParquetSource(self.spark, self.path, schemas.TOPIC_SCHEMA).stream(
            skip_missing, max_bytes
        )
        return (
            messages
            if self.after is None
            else messages.filter(F.col("msg_offset") > self.after)
        )

    def portions(
        self, messages: DataFrame, max_messages: int | None
    ) -> Iterator[DataFrame]:
        if max_messages is None:
            yield messages
            return
        with cached(messages):
            if messages.count() <= max_messages:
                yield messages
                return
            # The cache tracks min/max offsets per block, so each chunk scans only the matching blocks.
            with cached(messages.orderBy("msg_offset")) as sorted_df:
                for first_offset, last_offset in _get_chunk_offset_ranges(
                    sorted_df, max_messages
                ):
                    chunk = sorted_df.filter(
                        F.col("msg_offset").between(first_offset, last_offset)
                    )
                    yield (
                        chunk.coalesce(1)
                        if max_messages <= _SINGLE_TASK_MAX_MESSAGES
                        else chunk
                    )

    def publish(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        records = messages.select(
            F.current_timestamp().alias("arrived_at"), F.col("msg_value").cast("binary")
        )
        SegmentFolder(self.spark, self.path).append(records, "msg_offset", batch_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, with at-least-once delivery.

    Messages are keyed by symbol, which keeps each symbol's revisions in order. ``client_options``
    are Kafka client properties, such as ``security.protocol``.
    """

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return _to_messages(
            self.spark.read.load(
                format="kafka", subscribe=self.name, **self._connection()
            )
        )

    def starting_at(self, start: Start | None, offset_path: str) -> KafkaTopic:
        return replace(self, starting_offsets=start.value) if start else self

    def stream(
        self,
        max_messages: int | None = None,
        skip_missing: bool = False,
        max_bytes: int | None = None,
    ) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": not skip_missing,
        }
        if max_messages is not None:
            options["maxOffsetsPerTrigger"] = max_messages
        return _to_messages(
            self.spark.readStream.load(format="kafka", **options, **self._connection())
        )

    def portions(
        self, messages: DataFrame, max_messages: int | None
    ) -> Iterator[DataFrame]:
        # The source has already applied the limit through maxOffsetsPerTrigger.
        yield messages

    def publish(self, messages: DataFrame, batch_id: BatchId | None = None) -> None:
        records = messages.select(
            F.col("symbol").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        properties = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in properties.items()}


def open_topic(
    spark: SparkSession, address: str, create: bool = False, start: str = "latest"
) -> Topic:
    """Open the topic at ``address``: ``kafka://host:port[,host:port]/name[?option=value]`` or a directory path.

    The ``startingOffsets`` option overrides ``start`` for a new checkpoint; all other options are passed to
    the Kafka client. With ``create``, a missing directory is created.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return (
            FolderTopic.create(spark, address)
            if create
            else FolderTopic(spark, address)
        )
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(
            "a Kafka address needs servers and a topic: kafka://host:port/name"
        )
    options = dict(parse_qsl(url.query))
    starting_offsets = options.pop("startingOffsets", start)
    return KafkaTopic(spark, url.netloc, topic_name, starting_offsets, options)


def _get_chunk_offset_ranges(
    sorted_df: DataFrame, chunk_size: int
) -> list[tuple[int, int]]:
    """Return the first and last offset of each chunk of ``chunk_size`` messages in a cached, sorted batch."""
    counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partition_starts = list(
        accumulate(
            (counts.get(partition_id, 0) for partition_id in range(max(counts))),
            initial=0,
        )
    )
    rank = F.lit(partition_starts)[F.spark_partition_id()] + row_index_in_partition()
    chunks = sorted_df.select("msg_offset", rank.alias("rank")).groupBy(
        F.floor(F.col("rank") / chunk_size)
    )
    return sorted(
        (first, last)
        for _, first, last in chunks.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).collect()
    )


def _to_messages(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "offset AS msg_offset", "timestamp AS arrived_at", "value AS msg_value"
    )
