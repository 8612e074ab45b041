"""The end-to-end pipeline: ingest, statistics, scoring and load stages, connected by three topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickpane.sources.score_stores import ScoreStore
from tickpane.sources.topics import Topic
from tickpane.streaming.ingest import start_ingest
from tickpane.streaming.load import start_load
from tickpane.streaming.runtime import Run
from tickpane.streaming.scores import JoinLimits, start_scores
from tickpane.streaming.statistics import start_statistics
from tickpane.streaming.window_state import Emit
from tickpane.windows import STANDARD_WINDOWS, STATS_LATENESS, Windows

STAGES = ("ingest", "stats", "scores", "load")
# With six labels, a score message for this many ticks is about 330 kB.
TICKS_PER_MESSAGE = 1000


@dataclass(frozen=True)
class Topics:
    """The topics that connect the four stages."""

    prices: Topic
    stats: Topic
    scores: Topic


def start_application(
    responses: DataFrame,
    topics: Topics,
    store: ScoreStore,
    quarantine_path: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    emit: Emit = Emit.CLOSED,
    max_messages: int | None = None,
) -> list[StreamingQuery]:
    """Start the pipeline from the ``responses`` stream to ``store``. Each stage has its own checkpoint.

    Stages run concurrently in live mode and sequentially otherwise. By default a tick is scored against
    closed windows, with a latency of about an hour. With ``Emit.UPDATES`` it is scored within seconds
    against partial window aggregates, so the result depends on micro-batch timing.
    """
    if emit is Emit.CLOSED:
        join_limits = JoinLimits.for_closed_windows(windows, lateness)
        max_ticks = TICKS_PER_MESSAGE
    else:
        join_limits = JoinLimits(grid=windows.slide)
        max_ticks = None
    prices = topics.prices
    stats = topics.stats
    scores = topics.scores
    ingest_run, stats_run, scores_run, load_run = map(run.stage, STAGES)
    return [
        start_ingest(responses, prices, quarantine_path, ingest_run),
        start_statistics(prices, stats, stats_run, windows, lateness, emit),
        start_scores(prices, stats, scores, scores_run, join_limits, max_ticks),
        start_load(scores, store, load_run, windows.labels, max_messages),
    ]


def drain_application(
    spark: SparkSession, queries: Sequence[StreamingQuery], run: Run
) -> None:
    """Signal end of input to each stage of a live application, and block until all pending data is stored."""
    for stage_name, query in zip(STAGES, queries, strict=True):
        run.stage(stage_name).end_input(spark)
        query.processAllAvailable()
