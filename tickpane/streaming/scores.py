"""Streaming scoring jobs that join ticks to the windows starting at their event time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpane import schemas
from tickpane.functions.times import is_epoch_aligned
from tickpane.operators.messages import (
    decode_stats,
    decode_ticks,
    explode_entries,
    with_stats_header,
)
from tickpane.operators.published_scores import (
    decode_matched_stats,
    join_on_window_start,
    published_score,
    score_messages,
)
from tickpane.operators.ticks import filter_complete_ticks
from tickpane.sources.segments import BatchId
from tickpane.sources.topics import Topic
from tickpane.streaming.runtime import Run
from tickpane.streaming.statistics import start_closed_windows
from tickpane.windows import (
    JOIN_LATENESS,
    SLIDE_DURATION,
    STANDARD_WINDOWS,
    STATS_LATENESS,
    Windows,
)

NUM_SHARDS = 4
_BASE_JOIN_KEY = ["clock", "event_time", "symbol"]
JOIN_KEY = [*_BASE_JOIN_KEY, "lane"]


@dataclass(frozen=True)
class JoinLimits:
    """Watermark and salting settings for joining the tick and statistics streams.

    Rows are dropped once they fall behind both inputs' watermarks (maximum event time minus allowed
    lateness). If all window starts are known to be multiples of ``grid``, unaligned ticks can be filtered
    out before the join, which shrinks the state about 100x. Jobs that keep individual ticks in state salt
    the join key into ``lanes`` shards to reduce skew, at the cost of replicating the statistics to each.
    """

    tick_lateness: timedelta = JOIN_LATENESS
    stats_lateness: timedelta = JOIN_LATENESS
    grid: timedelta | None = None
    lanes: int = NUM_SHARDS

    def __post_init__(self) -> None:
        if self.lanes < 1:
            raise ValueError(f"a join needs at least one lane, not {self.lanes}")

    @classmethod
    def for_closed_windows(
        cls, windows: Windows, lateness: timedelta, num_shards: int = NUM_SHARDS
    ) -> JoinLimits:
        """Return limits that retain a tick in state until its longest window has closed."""
        return cls(lateness, windows.longest + windows.slide, windows.slide, num_shards)

    def waiting(
        self, ticks: DataFrame, stats: DataFrame, run: Run
    ) -> tuple[DataFrame, DataFrame]:
        """Watermark ticks on ``event_time`` and statistics on ``window_start``, then apply ``grid`` if set."""
        ticks = run.watermarked(
            ticks.drop("arrived_at"), "event_time", self.tick_lateness
        )
        stats = run.watermarked(
            stats.drop("arrived_at"), "window_start", self.stats_lateness
        )
        return (
            ticks.filter(is_epoch_aligned("event_time", self.grid))
            if self.grid
            else ticks
        ), stats

    def in_lanes(
        self, ticks: DataFrame, stats: DataFrame, run: Run
    ) -> tuple[DataFrame, DataFrame]:
        """Apply :meth:`waiting`, then salt each tick with a ``lane`` and replicate the statistics to every lane."""
        ticks, stats = self.waiting(ticks, stats, run)
        tick_salt = F.pmod(F.hash("msg_offset"), self.lanes)
        all_salts = F.explode(F.lit(list(range(self.lanes))))
        return ticks.withColumn("lane", tick_salt), stats.withColumn("lane", all_salts)


DEFAULT_JOIN_LIMITS = JoinLimits()


def start_scores(
    prices_topic: Topic,
    stats_topic: Topic,
    scores_topic: Topic,
    run: Run,
    limits: JoinLimits = DEFAULT_JOIN_LIMITS,
    max_ticks: int | None = None,
) -> StreamingQuery:
    """Publish one score message per matched symbol and event time, once the watermark has passed it.

    The state holds each distinct price and statistics message with its occurrence count. All rows for an
    event time are emitted and joined in the same micro-batch, so joined pairs are never shuffled or stored.
    Most statistics messages are late or match no tick, so their entries are decoded only when needed.
    If ``max_ticks`` is set, groups with more ticks than that are split across several messages.
    """
    ticks, raw_stats = limits.waiting(
        decode_ticks(prices_topic.stream()),
        with_stats_header(stats_topic.stream()),
        run,
    )
    unioned = ticks.select(*_BASE_JOIN_KEY, "price").unionByName(
        raw_stats.withColumnRenamed("window_start", "event_time").select(
            *_BASE_JOIN_KEY, "msg_value"
        ),
        allowMissingColumns=True,
    )
    row_counts = (
        unioned.filter(F.isnotnull("symbol"))
        .groupBy(unioned.columns)
        .agg(F.count("*").alias("copies"))
    )

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        scores_topic.publish(
            score_messages(decode_matched_stats(batch_df), max_ticks), batch_id
        )

    return run.for_each_batch(row_counts, publish_batch)


def start_pair_log(
    prices_topic: Topic,
    stats_topic: Topic,
    path: str,
    run: Run,
    limits: JoinLimits = DEFAULT_JOIN_LIMITS,
) -> StreamingQuery:
    """Append each scored (tick, statistics entry) pair to the table at ``path`` as soon as it is matched."""
    pairs = _join_and_score(
        *limits.in_lanes(
            decode_ticks(prices_topic.stream()), decode_stats(stats_topic.stream()), run
        )
    )
    return run.append_to(pairs.drop(*_BASE_JOIN_KEY), path)


def start_unscored_ticks(
    prices_topic: Topic,
    stats_topic: Topic,
    path: str,
    run: Run,
    limits: JoinLimits = DEFAULT_JOIN_LIMITS,
    slide: timedelta = SLIDE_DURATION,
) -> StreamingQuery:
    """Append slide-aligned ticks that match no statistics entry within ``limits`` to the table at ``path``."""
    ticks, stats = limits.in_lanes(
        decode_ticks(prices_topic.stream()), decode_stats(stats_topic.stream()), run
    )
    stats_keys = (
        stats.filter((F.size("windows") > 0) & is_epoch_aligned("window_start", slide))
        .select("clock", F.col("window_start").alias("event_time"), "symbol", "lane")
        .dropDuplicates()
        .withColumn("matched", F.lit(True))
    )
    eligible_ticks = ticks.filter(
        F.isnotnull("symbol") & is_epoch_aligned("event_time", slide)
    )
    # Stream-stream anti joins are unsupported, so use a left join and a null filter.
    unmatched_ticks = eligible_ticks.join(stats_keys, JOIN_KEY, "left").filter(
        F.isnull("matched")
    )
    return run.append_to(
        unmatched_ticks.select("msg_offset", "symbol", "event_time", "price"), path
    )


def start_final_scores(
    prices_topic: Topic,
    path: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    num_shards: int = NUM_SHARDS,
) -> list[StreamingQuery]:
    """Score the ticks at each window's start when it closes, writing to ``path`` partitioned by window label.

    One query emits closed windows and a second joins them to the buffered ticks. A symbol can have
    arbitrarily many ticks, and this split stores them as individual rows of join state.
    """
    closed_path = f"{run.checkpoint}/closed-windows"
    window_stage = run.stage("windows")
    score_stage = run.stage("scores")
    window_query = start_closed_windows(
        prices_topic,
        closed_path,
        window_stage,
        windows,
        lateness,
        ticked_starts_only=True,
    )

    ticks = filter_complete_ticks(decode_ticks(prices_topic.stream()))
    closed_windows = ticks.sparkSession.readStream.schema(
        schemas.WINDOW_STATS_SCHEMA
    ).parquet(closed_path)
    limits = JoinLimits.for_closed_windows(windows, lateness, num_shards)
    pairs = join_on_window_start(
        *limits.in_lanes(ticks, closed_windows, score_stage), JOIN_KEY
    )
    offset = F.col("tick_offset").alias("msg_offset")
    scores = pairs.select(
        offset, "window_label", "symbol", "event_time", published_score()
    )
    return [window_query, score_stage.append_to(scores, path, ["window_label"])]


def _join_and_score(ticks: DataFrame, stats: DataFrame) -> DataFrame:
    """Join each decoded tick to all statistics entries for its symbol and event time, and score each pair."""
    return explode_entries(
        join_on_window_start(ticks, stats, JOIN_KEY), "windows"
    ).select(
        *_BASE_JOIN_KEY,
        "tick_offset",
        "stats_offset",
        "entry_index",
        "window_label",
        published_score(),
    )
