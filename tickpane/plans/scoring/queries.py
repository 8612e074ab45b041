"""Queries that score ticks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane import schemas
from tickpane.functions.times import bucket_number, parse_iso
from tickpane.operators import robust, scoring, signals
from tickpane.operators.messages import decode_scores, explode_entries
from tickpane.operators.published_scores import (
    score_against_latest_stats,
    score_as_of_arrival,
)
from tickpane.operators.ticks import series_to_ticks
from tickpane.plans.replay import DEFAULT_CUTOFF, ReplayWorkspace
from tickpane.plans.results import write_and_read_back
from tickpane.sources.feed import Feed
from tickpane.sources.parquet import ParquetSource
from tickpane.sources.score_stores import ParquetScoreStore
from tickpane.sources.topics import FolderTopic, Topic
from tickpane.streaming.alerts import start_alerts
from tickpane.streaming.application import Topics, drain_application, start_application
from tickpane.streaming.load import LIVE_BATCH_MESSAGES
from tickpane.streaming.runtime import TRIGGER_INTERVAL, Mode, await_trigger, running
from tickpane.streaming.scores import (
    JoinLimits,
    start_final_scores,
    start_pair_log,
    start_scores,
    start_unscored_ticks,
)
from tickpane.streaming.statistics import start_statistics
from tickpane.streaming.window_state import Emit
from tickpane.windows import MILLISECOND, MINUTE, SLIDE_DURATION, STATS_LATENESS


def quotes_to_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages over the raw quote responses and return the documents in the score store."""
    replay = ReplayWorkspace(spark, "application", Mode.DRAIN)
    responses_df = Feed(spark, data_dir).quote_responses.stream()
    store = ParquetScoreStore(spark, replay.output)
    topics = Topics(*map(replay.topic, ("prices", "stats", "scores")))
    start_application(
        responses_df, topics, store, f"{replay.folder}/quarantine", replay.run
    )
    return store.read().drop("doc_id")


def application_live_loop(
    spark: SparkSession, data_dir: str, delivery: timedelta = 30 * MINUTE
) -> DataFrame:
    """Replay the responses through all four live stages, one batch per ``delivery``, and return the published scores.

    Each batch updates the windows it overlaps, and the streaming join drops late revisions.
    """
    recorded_df = Feed(spark, data_dir).quote_responses.read()
    replay = ReplayWorkspace(
        spark, "live-application", Mode.LIVE, interval=250 * MILLISECOND
    )
    responses_df = ParquetSource(
        spark, replay.inbox(), schemas.QUOTE_RESPONSES_SCHEMA
    ).stream()
    topics = Topics(*map(replay.topic, ("prices", "stats", "scores")))
    store = ParquetScoreStore(spark, replay.output)
    # One replayed batch spans many live triggers, so scale the load job's message limit to match.
    max_messages = LIVE_BATCH_MESSAGES * math.ceil(delivery / TRIGGER_INTERVAL)
    stages = start_application(
        responses_df,
        topics,
        store,
        f"{replay.folder}/rejects",
        replay.run,
        emit=Emit.UPDATES,
        max_messages=max_messages,
    )
    with running(stages):
        for _ in replay.deliveries(recorded_df, bucket_number("received_at", delivery)):
            for stage in stages:
                stage.processAllAvailable()
        drain_application(spark, stages, replay.run)
    score_time = parse_iso(F.col("score_time")).alias("score_time")
    return _read_published_entries(topics.scores).select(
        "symbol", score_time, "window_label", "zscore_price"
    )


def zscore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the score job over the price and statistics topics and return every entry it published."""
    feed = Feed(spark, data_dir)
    replay = ReplayWorkspace(spark, "scores", Mode.DRAIN)
    score_topic = replay.topic("scores")
    start_scores(feed.tick_messages, feed.stats_messages, score_topic, replay.run)
    return _read_published_entries(score_topic)


def zscore_live_partial(
    spark: SparkSession,
    data_dir: str,
    pauses: Sequence[datetime] = (
        DEFAULT_CUTOFF - 20 * MINUTE,
        DEFAULT_CUTOFF + 20 * MINUTE,
    ),
    interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Run the statistics and score jobs concurrently in live mode and return the early scores they published.

    The recorded feed is replayed in batches, split at the arrival times in ``pauses``. The join allows only
    1 second of lateness, so each tick is scored against the partial window statistics as of its own batch, and
    later revisions are dropped. Ticks that are still buffered are flushed at the end of input.
    """
    replay = ReplayWorkspace(spark, "live", Mode.LIVE, interval)
    price_topic = FolderTopic(spark, replay.inbox())
    stats_topic = replay.topic("stats")
    score_topic = replay.topic("scores")
    batch_index = sum(
        ((F.col("arrived_at") >= F.lit(boundary)).cast("int") for boundary in pauses),
        F.lit(0),
    )
    scoring_run = replay.run.stage("scores")
    statistics_job = start_statistics(
        price_topic, stats_topic, replay.run.stage("stats")
    )
    score_job = start_scores(
        price_topic,
        stats_topic,
        score_topic,
        scoring_run,
        JoinLimits(grid=SLIDE_DURATION),
    )
    with running([statistics_job, score_job]):
        for _ in replay.deliveries(
            Feed(spark, data_dir).tick_messages.read(), batch_index
        ):
            await_trigger(statistics_job)
            await_trigger(score_job)
        scoring_run.end_input(spark)
        # The first trigger detects the end of input, and the second flushes the buffered ticks.
        await_trigger(score_job)
        await_trigger(score_job)
    return _read_published_entries(score_topic)


def zscore_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Stop the score job's join at ``cutoff``, resume it, and return the joined pairs from both runs.

    Rows buffered in the join state still match after the restart, and input behind the 1-second watermark is dropped.
    """
    feed = Feed(spark, data_dir)
    replay = ReplayWorkspace(spark, "scores-restart")
    for price_topic, stats_topic in replay.in_two_deliveries(
        cutoff, feed.tick_messages, feed.stats_messages
    ):
        start_pair_log(price_topic, stats_topic, replay.output, replay.run)
    return spark.read.parquet(replay.output)


def zscore_completed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream final scores from the price topic alone, emitting each one when its window closes."""
    replay = ReplayWorkspace(spark, "final-scores")
    start_final_scores(Feed(spark, data_dir).tick_messages, replay.output, replay.run)
    scores_df = spark.read.schema(schemas.FINAL_SCORES_SCHEMA).parquet(replay.output)
    return scores_df.select(
        "msg_offset", "window_label", "symbol", "event_time", "zscore_price"
    )


def unscored_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks that align with a window start but have no matching statistics in the score job's join."""
    feed = Feed(spark, data_dir)
    replay = ReplayWorkspace(spark, "unscored", Mode.DRAIN)
    start_unscored_ticks(
        feed.tick_messages, feed.stats_messages, replay.output, replay.run
    )
    return spark.read.parquet(replay.output)


def price_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for prices outside their trailing three-sigma band, at most one per symbol every five minutes."""
    replay = ReplayWorkspace(spark, "alerts", Mode.DRAIN)
    start_alerts(
        Feed(spark, data_dir).tick_messages, replay.output, replay.run, STATS_LATENESS
    )
    return spark.read.schema(schemas.ALERTS_SCHEMA).parquet(replay.output)


def zscore_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score archived ticks against their six completed forward windows and write the result partitioned by label."""
    scores_df = scoring.compute_forward_scores(Feed(spark, data_dir).ticks.read())
    scores_df = scores_df.select(
        "tick_id", "window_label", "symbol", "event_time", "zscore_price"
    )
    return write_and_read_back(scores_df, output, "window_label")


def event_series_zscore(
    spark: SparkSession,
    data_dir: str,
    key: str = "event_type",
    value: str = "value",
    time: str = "ts",
) -> DataFrame:
    """Round and score the ``events`` table as ticks, using the given ``key``, ``value`` and ``time`` columns."""
    ticks_df = series_to_ticks(
        spark.read.parquet(f"{data_dir}/events.parquet"), key, value, time
    )
    return scoring.compute_forward_scores(ticks_df).select(
        "event_id", "symbol", "event_time", "window_label", "zscore_price"
    )


def zscore_every_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived tick against six forward windows that slide by the 100 ms tick interval."""
    return scoring.every_tick_scores(
        Feed(spark, data_dir).ticks.read().drop("arrived_at")
    ).drop("price")


def zscore_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived tick against the six latest windows that ended before it."""
    return scoring.trailing_scores(
        Feed(spark, data_dir).ticks.read().drop("arrived_at")
    ).drop("price")


def zscore_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the price topic against the latest published revision of each window."""
    feed = Feed(spark, data_dir)
    return score_against_latest_stats(
        feed.tick_messages.read(), feed.stats_messages.read()
    )


def zscore_asof_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against the latest statistics as of its arrival, if they are at most 10 minutes old."""
    feed = Feed(spark, data_dir)
    return score_as_of_arrival(feed.tick_messages.read(), feed.stats_messages.read())


def zscore_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ticks using the 15-minute median and median absolute deviation (MAD), which are robust to bad ticks."""
    return robust.compute_robust_scores(Feed(spark, data_dir).ticks.read())


def ewma_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 10-second closing prices against an EWMA baseline, which avoids window boundary effects."""
    return signals.compute_ewma_scores(Feed(spark, data_dir).ticks.read())


def _read_published_entries(scores: Topic) -> DataFrame:
    messages_df = decode_scores(scores.read()).withColumn(
        "n_entries", F.size("zscores").cast("long")
    )
    return explode_entries(messages_df, "zscores").select(
        "score_time", "symbol", "window_label", "zscore_price", "n_entries"
    )
