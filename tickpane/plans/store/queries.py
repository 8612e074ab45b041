"""Queries that load, export and report on the score store."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.operators import anomalies, models, price_paths, topic_audits
from tickpane.operators.messages import export_scores
from tickpane.plans.replay import DEFAULT_CUTOFF, ReplayWorkspace
from tickpane.plans.results import publish_and_read_back
from tickpane.sources.feed import Feed
from tickpane.sources.parquet import write_parquet
from tickpane.sources.score_stores import ParquetScoreStore
from tickpane.sources.scratch import materialise
from tickpane.sources.topics import FolderTopic, Start
from tickpane.streaming.load import LIVE_BATCH_MESSAGES, LoadProgress, start_load
from tickpane.windows import WINDOW_LABELS


def score_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score topic into a copy of the store and return the resulting documents."""
    feed = Feed(spark, data_dir)
    replay = ReplayWorkspace(spark, "load")
    store = ParquetScoreStore(spark, replay.output)
    store.restore(feed.score_documents.read())
    start_load(feed.score_messages, store, replay.run)
    return store.read()


def score_load_catchup(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    max_batches: int = 20,
) -> DataFrame:
    """Start the load job at the latest offset, stop it, resume it to process the backlog, and return its progress.

    The job first subscribes at ``cutoff``. The live batch size is raised if needed to finish within ``max_batches``.
    """
    feed = Feed(spark, data_dir)
    replay = ReplayWorkspace(spark, "load-catchup")
    store = ParquetScoreStore(spark, replay.output)
    progress = LoadProgress(spark, f"{replay.folder}/progress")
    store.restore(feed.score_documents.read())

    topic = FolderTopic(spark, replay.inbox())
    messages_df = feed.score_messages.read()
    cutoff_offset = (
        messages_df.filter(F.col("arrived_at") < F.lit(cutoff))
        .agg(F.max("msg_offset"))
        .first()[0]
    )
    in_backlog = (
        F.lit(True) if cutoff_offset is None else F.col("msg_offset") > cutoff_offset
    )
    batch_size = max(
        LIVE_BATCH_MESSAGES,
        math.ceil(messages_df.filter(in_backlog).count() / max_batches),
    )
    for subdir, predicate in (("before", ~in_backlog), ("backlog", in_backlog)):
        write_parquet(messages_df.filter(predicate), f"{topic.path}/{subdir}")
        start_load(
            topic,
            store,
            replay.run,
            WINDOW_LABELS,
            batch_size,
            Start.LATEST,
            progress,
            max_bytes=None,
        )
    return progress.read()


def score_store_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored documents as score messages, to rebuild the topic or populate another store."""
    return publish_and_read_back(
        materialise(
            export_scores(Feed(spark, data_dir).score_documents.read()),
            "exported-scores",
        ),
        output,
    )


def score_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the score topic and return the missing, stale and orphaned documents."""
    feed = Feed(spark, data_dir)
    return topic_audits.find_store_mismatches(
        feed.score_messages.read(), feed.score_documents.read()
    )


def score_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per symbol and time, with all six scores and the number of windows that flag an anomaly."""
    return anomalies.build_score_overview(Feed(spark, data_dir).score_documents.read())


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most extreme scores per symbol, label and day."""
    return anomalies.get_top_scores(Feed(spark, data_dir).score_documents.read())


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extreme scores at most a minute apart into episodes, so that each price move is reported once."""
    return anomalies.detect_anomaly_episodes(
        Feed(spark, data_dir).score_documents.read()
    )


def anomaly_price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each extreme score with the price movement in its window, since score documents contain no prices."""
    feed = Feed(spark, data_dir)
    return price_paths.compute_price_context(
        feed.score_documents.read(), feed.ticks.read()
    )


def anomaly_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of symbols with an extreme score per minute, to separate market-wide from isolated shocks."""
    return anomalies.compute_anomaly_breadth(
        Feed(spark, data_dir).score_documents.read()
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spread, tails and undefined (zero) values of stored scores by label and symbol, with totals."""
    return anomalies.compute_score_distribution(
        Feed(spark, data_dir).score_documents.read()
    )


def score_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate alert thresholds as the 95th, 99th and 99.9th percentiles of historical absolute scores."""
    return anomalies.compute_score_thresholds(
        Feed(spark, data_dir).score_documents.read()
    )


def multi_window_outliers(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit the covariance of the six scores on data before ``cutoff`` and flag later multivariate outliers."""
    return models.detect_multivariate_outliers(
        Feed(spark, data_dir).score_documents.read(), cutoff
    )
