"""Z-scores of ticks against externally published statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.functions.moments import zscore
from tickpane.functions.times import (
    bucket_number,
    floor_div,
    format_iso_timestamp,
    to_micros,
    micros_between,
    micros_into_bucket,
)
from tickpane.operators.labels import unpivot_labels
from tickpane.operators.messages import (
    STATS_VALUES,
    decode_stats,
    decode_ticks,
    encode_scores,
    pivot_entries_by_label,
    get_latest_windows,
    with_stats_list,
)
from tickpane.operators.skew import GROUP_LIMIT, large_groups
from tickpane.sources.scratch import materialise
from tickpane.windows import WINDOW_LABELS, MINUTE, SLIDE_DURATION

_JOIN_KEY = ["event_time", "symbol"]
# Expected number of sampled ticks per full shard when the as-of join estimates symbol skew.
_SAMPLES_PER_SHARD = 500


def join_on_window_start(
    ticks: DataFrame, stats: DataFrame, key: Sequence[str] = ("event_time", "symbol")
) -> DataFrame:
    """Join each decoded tick to its symbol's statistics for windows that start at its event time.

    The message offsets are renamed to ``tick_offset`` and ``stats_offset``. Supports batch and streaming
    inputs; streaming callers add their watermarked column to ``key``.
    """
    left = ticks.select(*key, F.col("msg_offset").alias("tick_offset"), "price")
    right = stats.drop("arrived_at").withColumnsRenamed(
        {"msg_offset": "stats_offset", "window_start": "event_time"}
    )
    return left.join(right, list(key))


def join_tables_on_window_start(ticks: DataFrame, stats: DataFrame) -> DataFrame:
    """Apply :func:`join_on_window_start` to batch inputs, pre-filtering the ticks.

    Window starts have few distinct offsets from the slide grid, normally just zero. A semi join drops ticks
    at other offsets (about 99%) before the shuffle.
    """
    stats = materialise(stats, "published-starts")
    phases = materialise(
        stats.select(
            micros_into_bucket("window_start", SLIDE_DURATION).alias("phase")
        ).distinct(),
        "published-phases",
    )
    return join_on_window_start(
        ticks.join(
            phases,
            micros_into_bucket("event_time", SLIDE_DURATION) == F.col("phase"),
            "semi",
        ),
        stats,
    )


def published_score() -> Column:
    """Return the ``zscore_price`` expression for a tick joined to a statistics entry."""
    return zscore(F.col("price"), F.col("avg_price"), F.col("std_price")).alias(
        "zscore_price"
    )


def decode_matched_stats(rows: DataFrame) -> DataFrame:
    """Decode statistics message bodies into ``windows``, dropping messages with no entries or no matching tick.

    ``rows`` must have ``symbol, event_time, msg_value``. Rows with a null body are ticks and are always kept.
    """
    is_tick = F.isnull("msg_value")
    matched = rows.withColumn(
        "is_ticked", F.bool_or(is_tick).over(Window.partitionBy(_JOIN_KEY))
    ).filter("is_ticked")
    return (
        with_stats_list(matched)
        .filter(is_tick | (F.size("windows") > 0))
        .drop("is_ticked", "msg_value")
    )


def score_messages(rows: DataFrame, max_ticks: int | None = None) -> DataFrame:
    """Build one message per symbol and event time, scoring every tick against every matching published entry.

    ``rows`` must have ``symbol, event_time, copies``, and either a tick's ``price`` or a ``windows`` array. Scores
    are sorted ascending within each label. With ``max_ticks``, ticks that share a time are split across messages in
    ascending price order. Either way, a last-write-wins store keeps the maximum score against a completed window.
    """
    key_window = Window.partitionBy(_JOIN_KEY)
    is_tick = F.isnull("windows")
    matched = rows.withColumn(
        "is_published", F.count("windows").over(key_window) > 0
    ).filter("is_published")
    with_parts = (
        _split_ticks_into_parts(matched, max_ticks)
        if max_ticks
        else matched.withColumn("part", F.lit(0))
    )
    parts = with_parts.groupBy(*_JOIN_KEY, "part").agg(
        F.collect_list(F.when(is_tick, F.struct("price", "copies"))).alias("ticks"),
        F.collect_list(F.when(~is_tick, F.struct("windows", "copies"))).alias(
            "revisions"
        ),
    )
    with_revisions = parts.withColumn(
        "revisions", F.max("revisions").over(key_window)
    ).filter(F.size("ticks") > 0)
    sorted_parts = with_revisions.sortWithinPartitions(*_JOIN_KEY, "part")
    return encode_scores(
        sorted_parts.select(
            "symbol",
            format_iso_timestamp("event_time").alias("score_time"),
            _build_zscores_array(),
        )
    )


def score_against_latest_stats(
    tick_messages: DataFrame,
    stats_messages: DataFrame,
    labels: tuple[str, ...] = WINDOW_LABELS,
) -> DataFrame:
    """Score each tick against the latest published revision of every window that starts at its event time."""
    matches = join_tables_on_window_start(
        decode_ticks(tick_messages), get_latest_windows(stats_messages, labels)
    )
    pairs = unpivot_labels(matches, labels, "entry").select("*", "entry.*")
    stats_offset = F.col("msg_offset").alias("stats_offset")
    return pairs.select(
        "tick_offset",
        "window_label",
        "symbol",
        "event_time",
        stats_offset,
        published_score(),
    )


def score_as_of_arrival(
    tick_messages: DataFrame,
    stats_messages: DataFrame,
    labels: tuple[str, ...] = WINDOW_LABELS,
    max_age: timedelta = 10 * MINUTE,
    lane_size: int = GROUP_LIMIT,
) -> DataFrame:
    """Score each tick against the latest entry for each label as of the tick's arrival time.

    Entries older than ``max_age`` are ignored. To avoid joining ticks to every candidate entry, the inputs
    are unioned and sorted by arrival time per symbol and period, and the latest entries are forward-filled.
    """

    def decode_tick_arrivals(messages: DataFrame) -> DataFrame:
        ticks = decode_ticks(messages).filter(
            F.isnotnull("symbol") & F.isnotnull("price")
        )
        period = bucket_number("arrived_at", max_age).alias("period")
        return ticks.select(
            period,
            "symbol",
            "arrived_at",
            F.col("msg_offset").alias("tick_offset"),
            "price",
        )

    ticks, versions = decode_tick_arrivals(tick_messages), _build_stats_versions(
        stats_messages, labels, max_age
    )
    partition_key = ["period", "symbol"]

    # Sampling only determines how many shards a skewed key is salted into; it never affects the result.
    fraction = min(1.0, _SAMPLES_PER_SHARD / lane_size)
    skewed_keys = large_groups(
        decode_tick_arrivals(tick_messages.sample(fraction, seed=0)),
        partition_key,
        lane_size * fraction,
    )
    if skewed_keys is not None:
        n_shards = F.coalesce(
            F.ceil(F.col("n_rows") / (lane_size * fraction)), F.lit(1)
        )
        tick_shard = F.pmod(F.xxhash64("tick_offset"), n_shards)
        all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1))
        ticks = ticks.join(skewed_keys, partition_key, "left").withColumn(
            "lane", tick_shard
        )
        versions = versions.join(skewed_keys, partition_key, "left").withColumn(
            "lane", all_shards
        )
        partition_key.append("lane")

    # Nulls sort first: entries carried over from the previous period come first, and entries precede ticks on ties.
    arrival_window = Window.partitionBy(*partition_key).orderBy(
        "arrived_at", "tick_offset"
    )
    fill_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ticks_with_stats = (
        ticks.unionByName(versions, allowMissingColumns=True)
        .withColumns(
            {
                label: F.last(label, ignorenulls=True).over(fill_window)
                for label in labels
            }
        )
        .filter(F.isnotnull("tick_offset"))
    )
    return (
        unpivot_labels(ticks_with_stats, labels, "entry")
        .filter(
            micros_between("entry.published_at", "arrived_at") <= to_micros(max_age)
        )
        .select("tick_offset", "window_label", "symbol", "price", "entry.*")
        .select(
            "tick_offset",
            "window_label",
            "symbol",
            F.col("msg_offset").alias("stats_offset"),
            published_score(),
        )
    )


def _split_ticks_into_parts(rows: DataFrame, max_ticks: int) -> DataFrame:
    """Split each key's ticks and their ``copies`` into parts in price order. Statistics rows get a null ``part``."""
    is_tick = F.isnull("windows")
    end = F.col("end")
    part = F.col("part")
    cumulative_ticks = F.sum(F.when(is_tick, F.col("copies"))).over(
        Window.partitionBy(_JOIN_KEY).orderBy("price")
    )
    start = end - F.col("copies")
    parts = F.when(
        is_tick, F.sequence(floor_div(start, max_ticks), floor_div(end - 1, max_ticks))
    )
    copies_in_part = F.least(end, (part + 1) * max_ticks) - F.greatest(
        start, part * max_ticks
    )
    return (
        rows.withColumn("end", cumulative_ticks)
        .withColumn("part", F.explode_outer(parts))
        .withColumn(
            "copies", F.when(is_tick, copies_in_part).otherwise(F.col("copies"))
        )
    )


@cache
def _build_zscores_array() -> Column:
    """Build ``zscores`` from ``ticks`` and ``revisions``. Cached, as it is slow to build and every batch needs it."""

    def score_pair(tick: Column, revision: Column, entry: Column) -> Column:
        score = zscore(tick["price"], entry["avg_price"], entry["std_price"])
        return F.struct(
            F.array_position(F.lit(list(WINDOW_LABELS)), entry["window"]).alias("rank"),
            F.struct(
                entry["window"].alias("window"), score.alias("zscore_price")
            ).alias("scored"),
            (tick["copies"] * revision["copies"]).cast("int").alias("copies"),
        )

    def score_against_revision(revision: Column) -> Column:
        entries = revision["windows"]
        return _flat_map(
            entries,
            lambda entry: F.transform(
                "ticks", lambda tick: score_pair(tick, revision, entry)
            ),
        )

    sorted_pairs = F.sort_array(_flat_map(F.col("revisions"), score_against_revision))
    return _flat_map(
        sorted_pairs, lambda pair: F.array_repeat(pair["scored"], pair["copies"])
    ).alias("zscores")


def _flat_map(items: Column, function: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(items, function))


def _build_stats_versions(
    stats_messages: DataFrame, labels: tuple[str, ...], period_length: timedelta
) -> DataFrame:
    """Return the latest entry for each label per symbol and arrival time.

    A row with a null ``arrived_at`` carries over the latest entries from the previous period.
    """
    period = bucket_number("arrived_at", period_length)
    target_periods = F.array(
        F.struct(period.alias("period"), "arrived_at"),
        F.struct(
            (period + 1).alias("period"),
            F.lit(None).cast("timestamp").alias("arrived_at"),
        ),
    )

    def get_latest_version(label: str) -> Column:
        version = F.struct(
            "published_at",
            "msg_offset",
            *[F.col(label)[name].alias(name) for name in STATS_VALUES],
        )
        return F.max(F.when(F.isnotnull(label), version)).alias(label)

    return (
        pivot_entries_by_label(
            decode_stats(stats_messages).filter(F.isnotnull("symbol")), labels
        )
        .select(
            "symbol",
            F.col("arrived_at").alias("published_at"),
            "msg_offset",
            *labels,
            F.inline(target_periods),
        )
        .groupBy("arrived_at", "period", "symbol")
        .agg(*map(get_latest_version, labels))
    )
