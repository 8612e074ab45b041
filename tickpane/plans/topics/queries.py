"""Queries over the statistics and score topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane import schemas
from tickpane.functions.times import format_iso_timestamp
from tickpane.operators import topic_audits, topic_health
from tickpane.operators.messages import (
    STATS_KEY,
    STATS_VALUES,
    compact_stats,
    decode_stats,
    pivot_entries_by_label,
    export_scores,
    explode_score_entries,
    explode_stats_entries,
)
from tickpane.operators.moving_stats import to_stats_messages, compute_window_moments
from tickpane.operators.scoring import compute_forward_scores, get_max_scores
from tickpane.plans.replay import ReplayWorkspace
from tickpane.plans.results import publish_and_read_back, write_and_read_back
from tickpane.sources.feed import Feed
from tickpane.sources.scratch import create_scratch_dir, materialise
from tickpane.sources.topics import open_topic
from tickpane.streaming.current_tables import start_latest_stats
from tickpane.windows import WINDOW_LABELS, STANDARD_WINDOWS


def stats_topic_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the statistics topic as a flat history table that keeps every revision."""
    entries_df = explode_stats_entries(Feed(spark, data_dir).stats_messages.read())
    return write_and_read_back(
        entries_df.select("msg_offset", "entry_index", *STATS_KEY, *STATS_VALUES),
        output,
    )


def stats_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the statistics topic into a keyed table, upserting each window's latest revision."""
    replay = ReplayWorkspace(spark, "latest-stats")
    start_latest_stats(Feed(spark, data_dir).stats_messages, replay.output, replay.run)
    return replay.result(schemas.LATEST_STATS_SCHEMA).drop("entry_index")


def stats_topic_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish the statistics topic as one message per symbol and window start, dropping superseded revisions."""
    messages_df = compact_stats(Feed(spark, data_dir).stats_messages.read())
    messages_df = messages_df.select(
        "symbol",
        format_iso_timestamp("window_start").alias("start_text"),
        "windows",
        "msg_value",
    )
    return publish_and_read_back(materialise(messages_df, "compacted-stats"), output)


def stats_topic_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive's completed windows as statistics messages, to rebuild the topic after data loss."""
    topic = open_topic(spark, output or create_scratch_dir(spark, "topic"))
    moments_df = compute_window_moments(
        Feed(spark, data_dir).ticks.read(), STANDARD_WINDOWS
    )
    topic.publish(to_stats_messages(moments_df, STANDARD_WINDOWS))

    entries_df = pivot_entries_by_label(
        decode_stats(
            topic.read().withColumn("body", F.col("msg_value").cast("string"))
        ),
        WINDOW_LABELS,
    )
    stat_cols = [
        F.col(label)[f"{stat}_price"].alias(f"{stat}_{label}")
        for label in WINDOW_LABELS
        for stat in ("avg", "std")
    ]
    start_text = format_iso_timestamp("window_start").alias("start_text")
    return entries_df.select(
        "symbol", start_text, *stat_cols, F.col("body").alias("msg_value")
    )


def stats_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each window's latest published mean with the mean recomputed from the price topic."""
    feed = Feed(spark, data_dir)
    return topic_audits.reconcile_means(
        feed.tick_messages.read(), feed.stats_messages.read()
    )


def stats_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often published windows are revised and how far their means drift, to assess early scores."""
    return topic_audits.compute_revision_drift(
        Feed(spark, data_dir).stats_messages.read()
    )


def early_score_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of scores based on a window's first revision, and count the alerts they raised or missed."""
    feed = Feed(spark, data_dir)
    return topic_audits.compute_early_score_errors(
        feed.tick_messages.read(), feed.stats_messages.read()
    )


def score_topic_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archive's scores as score messages, so that the load job can backfill a store after an outage."""
    documents_df = get_max_scores(
        compute_forward_scores(Feed(spark, data_dir).ticks.read())
    )
    return publish_and_read_back(
        materialise(export_scores(documents_df), "backfilled-scores"), output
    )


def score_topic_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the score topic as a flat history table that includes each entry's load outcome."""
    entries_df = explode_score_entries(Feed(spark, data_dir).score_messages.read())
    entries_df = entries_df.select(
        "msg_offset",
        "entry_index",
        "score_time",
        "symbol",
        "window_label",
        "zscore_price",
    )
    return write_and_read_back(topic_audits.with_load_outcome(entries_df), output)


def score_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that the load job routes to each label's collection, and those left unrouted."""
    return topic_audits.count_by_route(Feed(spark, data_dir).score_messages.read())


def score_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose IDs would collide across symbols if collections were keyed by time alone."""
    return topic_audits.find_id_collisions(Feed(spark, data_dir).score_messages.read())


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks per symbol and hour that were eligible for scoring, had statistics, and had a score published."""
    feed = Feed(spark, data_dir)
    ticks_df = feed.tick_messages.read()
    stats_df = feed.stats_messages.read()
    scores_df = feed.score_messages.read()
    return topic_audits.compute_score_coverage(ticks_df, stats_df, scores_df)


def topic_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered messages per topic and hour, and measure their delay since the first delivery."""
    return topic_health.count_redeliveries(Feed(spark, data_dir).all_messages())


def topic_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's observed fields, types and first-seen times, to detect drift from the declared schemas."""
    return topic_health.profile_json_fields(Feed(spark, data_dir).all_messages())
