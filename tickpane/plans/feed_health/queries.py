"""Queries on the quality and timeliness of the feed."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.operators import alerts, bad_ticks, feed_quality
from tickpane.operators.messages import decode_ticks, extract_message_times
from tickpane.plans.replay import DEFAULT_CUTOFF, ReplayWorkspace
from tickpane.sources.feed import Feed
from tickpane.streaming.feed_health import start_sessions, with_outages
from tickpane.streaming.runtime import Mode


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid, duplicate and conflicting ticks per symbol and arrival date."""
    return feed_quality.count_tick_faults(Feed(spark, data_dir).ticks.read())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices per symbol, which make standard deviations zero and scores meaningless."""
    return feed_quality.detect_frozen_prices(Feed(spark, data_dir).ticks.read())


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late ticks that the 10-second watermark can drop from windows, and how many windows each would miss."""
    return feed_quality.late_ticks(
        decode_ticks(Feed(spark, data_dir).tick_messages.read())
    )


def lateness_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each score job input is late under a range of watermark delays."""
    feed = Feed(spark, data_dir)
    profiles = [
        feed_quality.compute_lateness_profile(
            extract_message_times(topic.read(), name)
        ).select(F.lit(name).alias("topic"), "*")
        for name, topic in (
            ("price", feed.tick_messages),
            ("stats", feed.stats_messages),
        )
    ]
    return reduce(DataFrame.unionByName, profiles)


def arrival_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from event time to arrival for ticks, statistics and scores, per topic and hour."""
    message_times = [
        extract_message_times(messages, topic)
        for topic, messages in Feed(spark, data_dir).all_messages().items()
    ]
    return feed_quality.compute_arrival_lags(
        reduce(DataFrame.unionByName, message_times)
    )


def feed_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols, tick times and price levels per hour and per day."""
    return feed_quality.estimate_feed_cardinality(Feed(spark, data_dir).ticks.read())


def feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each symbol's ticks into sessions of uninterrupted polling, and add the outages between them."""
    replay = ReplayWorkspace(spark, "sessions", Mode.DRAIN)
    start_sessions(Feed(spark, data_dir).ticks.stream(), replay.output, replay.run)
    return with_outages(spark.read.parquet(replay.output))


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a bad-tick classifier on reviewed ticks before ``cutoff``, and score the whole archive."""
    feed = Feed(spark, data_dir)
    return bad_ticks.predict_bad_ticks(
        feed.ticks.read(), feed.tick_reviews.read(), cutoff
    )


def alert_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate z-score alerts against analysts' verdicts, for every window length and threshold."""
    feed = Feed(spark, data_dir)
    return alerts.evaluate_alert_thresholds(
        feed.ticks.read(), bad_ticks.get_latest_verdicts(feed.tick_reviews.read())
    )
