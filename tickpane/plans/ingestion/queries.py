"""Queries that ingest ticks from quote responses and the price topic, or republish them to that topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.functions.times import format_iso_timestamp
from tickpane.operators.messages import decode_ticks, encode_ticks, validate_ticks
from tickpane.operators.quotes import (
    validate_responses,
    compute_poll_health,
    get_rejected_responses,
)
from tickpane.operators.ticks import filter_complete_ticks, floor_event_time
from tickpane.plans.replay import ReplayWorkspace
from tickpane.plans.results import publish_and_read_back, write_and_read_back
from tickpane.sources.feed import Feed
from tickpane.streaming.feed_health import start_deduplication
from tickpane.streaming.ingest import start_ingest
from tickpane.streaming.runtime import Mode


def quote_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job over the landed responses and return the tick messages it published."""
    replay = ReplayWorkspace(spark, "ingest")
    price_topic = replay.topic("prices")
    start_ingest(
        Feed(spark, data_dir).quote_responses.stream(),
        price_topic,
        f"{replay.folder}/quarantine",
        replay.run,
    )
    return decode_ticks(price_topic.read()).select(
        "symbol", "price", format_iso_timestamp("event_time").alias("event_time")
    )


def quote_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write responses that produce no tick to a quarantine table, with the rejection reason."""
    return write_and_read_back(
        get_rejected_responses(
            validate_responses(Feed(spark, data_dir).quote_responses.read())
        ),
        output,
    )


def quote_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls by reason, and responses with a mismatched symbol, per symbol and hour."""
    return compute_poll_health(Feed(spark, data_dir).quote_responses.read())


def tick_topic_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the price topic into a typed archive and a quarantine that keeps the raw bytes.

    Both are written in one pass, as the partitions ``destination=archive`` and ``destination=quarantine``, so they
    are overwritten together and always cover the topic exactly once.
    """
    destination = F.when(F.col("status") == "ok", "archive").otherwise("quarantine")
    messages = validate_ticks(Feed(spark, data_dir).tick_messages.read()).withColumn(
        "destination", destination
    )
    return write_and_read_back(messages, output, "destination").select(
        "msg_offset", "symbol", "price", "event_time", "status"
    )


def tick_replay_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish the archive's complete ticks as price messages, to backfill downstream jobs."""
    ticks = floor_event_time(filter_complete_ticks(Feed(spark, data_dir).ticks.read()))
    return publish_and_read_back(
        encode_ticks(ticks.select("tick_id", "symbol", "price", "event_time")), output
    )


def tick_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price topic into a table of deduplicated ticks."""
    replay = ReplayWorkspace(spark, "deduplication", Mode.DRAIN)
    start_deduplication(Feed(spark, data_dir).tick_messages, replay.output, replay.run)
    return spark.read.parquet(replay.output)
