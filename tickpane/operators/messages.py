"""Decode, flatten, nest and encode price, statistics and score messages.

Decoding and flattening are stateless and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.bodies import (
    decode_body,
    decode_nested_body,
    decode_stats_header,
    decode_tick_body,
    encode_body,
    expand_struct,
)
from tickpane.functions.numbers import pack_sort_key
from tickpane.functions.times import format_iso_timestamp, parse_iso
from tickpane.operators.labels import has_label, unpivot_labels
from tickpane.schemas import (
    BODY_SCHEMAS,
    SCORE_BODY_SCHEMA,
    STATS_BODY_SCHEMA,
    TICK_BODY_SCHEMA,
)
from tickpane.windows import WINDOW_LABELS

STATS_KEY = ("window_start", "symbol", "window_label")
STATS_VALUES = ("avg_price", "std_price")
SCORE_KEY = ("symbol", "score_time", "window_label")


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Replace each price message's body with ``symbol, price, event_time``."""
    return _unpack_body(messages, _decoder("price"))


def decode_stats(messages: DataFrame) -> DataFrame:
    """Replace each statistics message's body with ``window_start, symbol, windows``."""
    decoded = _unpack_body(messages, _decoder("stats"))
    return decoded.withColumnRenamed("timestamp", "window_start")


def with_stats_header(messages: DataFrame) -> DataFrame:
    """Add each statistics message's ``window_start`` and ``symbol``, which are much cheaper to decode than its array."""
    decoded = messages.select(
        "*", expand_struct(decode_stats_header(F.col("msg_value")))
    )
    return decoded.withColumnRenamed("timestamp", "window_start")


def with_stats_list(messages: DataFrame) -> DataFrame:
    """Add each statistics message's decoded ``windows`` array."""
    return messages.select(
        "*", expand_struct(F.struct(_decoder("stats")["windows"].alias("windows")))
    )


def decode_scores(messages: DataFrame) -> DataFrame:
    """Replace each score message's body with ``score_time`` (an unparsed string), ``symbol, zscores``."""
    decoded = _unpack_body(messages, _decoder("score"))
    return decoded.withColumnRenamed("timestamp", "score_time")


def extract_message_times(messages: DataFrame, topic: str) -> DataFrame:
    """Extract ``topic, msg_offset, arrived_at, time`` from the ``price``, ``stats`` or ``score`` topic, skipping arrays."""
    body = F.col("msg_value")
    fields, timestamp = {
        "price": (_decoder("price"), F.col("event_time")),
        "stats": (
            decode_body(body, {"timestamp": STATS_BODY_SCHEMA["timestamp"]}),
            F.col("timestamp"),
        ),
        "score": (
            decode_body(body, {"timestamp": SCORE_BODY_SCHEMA["timestamp"]}),
            parse_iso(F.col("timestamp")),
        ),
    }[topic]
    decoded = _unpack_body(messages, fields)
    return decoded.select(
        F.lit(topic).alias("topic"), "msg_offset", "arrived_at", timestamp.alias("time")
    )


def validate_ticks(messages: DataFrame) -> DataFrame:
    """Decode price messages and add a ``status``: ``ok``, or the first validation error.

    Only invalid messages retain their raw ``msg_value``.
    """
    no_symbol = F.isnull("symbol")
    no_price = F.isnull("price")
    no_time = F.isnull("event_time")
    error = (
        F.when(no_symbol & no_price & no_time, "unreadable")
        .when(no_symbol, "no_symbol")
        .when(no_price, "no_price")
        .when(no_time, "no_time")
    )
    return messages.select("*", expand_struct(_decoder("price"))).withColumns(
        {
            "status": error.otherwise("ok"),
            "msg_value": F.when(error.isNotNull(), F.col("msg_value")),
        }
    )


def explode_entries(decoded: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into ``entry_index``, ``window_label`` and the entry values, keeping other columns."""
    other_cols = [name for name in decoded.columns if name != array_col]
    entries = decoded.select(
        *other_cols, F.posexplode(array_col).alias("entry_index", "entry")
    )
    return entries.select(*other_cols, "entry_index", "entry.*").withColumnRenamed(
        "window", "window_label"
    )


def explode_stats_entries(messages: DataFrame) -> DataFrame:
    """Return one row per statistics entry, including revisions and unknown labels."""
    return explode_entries(decode_stats(messages), "windows")


def explode_score_entries(messages: DataFrame) -> DataFrame:
    """Return one row per score entry, including duplicates and unknown labels."""
    return explode_entries(decode_scores(messages), "zscores")


def filter_routable_entries(
    entries: DataFrame, key_cols: Sequence[str], labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Keep entries with a known label and no nulls in ``key_cols``."""
    return entries.filter(has_label(labels)).dropna(subset=list(key_cols))


def entry_sort_key() -> Column:
    """Build a numeric sort key that orders entries by offset, then by position in the message."""
    return pack_sort_key(F.col("msg_offset"), F.col("entry_index"), minor_bits=32)


def get_latest_entries(
    entries: DataFrame,
    key_cols: Sequence[str],
    values: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest entry's ``msg_offset``, ``entry_index`` and ``values`` for each key, plus ``extra_aggs``."""
    latest_aggs = [
        F.max_by(name, entry_sort_key()).alias(name)
        for name in ("entry_index", *values)
    ]
    return entries.groupBy(*key_cols).agg(
        F.max("msg_offset").alias("msg_offset"), *latest_aggs, *extra_aggs
    )


def pivot_entries_by_label(decoded: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot the decoded ``windows`` array into one column per label, holding that label's last entry or null."""

    def get_last_entry(label: str) -> Column:
        position_from_end = F.array_position("labels_from_end", label).cast("int")
        return F.get("windows", F.size("windows") - position_from_end)

    indexed = decoded.withColumn("labels_from_end", F.reverse("windows.window"))
    return indexed.withColumns({label: get_last_entry(label) for label in labels}).drop(
        "windows", "labels_from_end"
    )


def get_latest_windows(
    messages: DataFrame,
    labels: Sequence[str] = WINDOW_LABELS,
    values: Sequence[str] = STATS_VALUES,
) -> DataFrame:
    """Return each label's latest statistics revision (``msg_offset`` and ``values``) per symbol and window start."""

    def get_latest_revision(label: str) -> Column:
        offset = F.when(F.isnotnull(label), F.col("msg_offset"))
        latest_values = [
            F.max_by(F.col(label)[name], offset).alias(name) for name in values
        ]
        return F.when(
            F.max(offset).isNotNull(),
            F.struct(F.max(offset).alias("msg_offset"), *latest_values),
        ).alias(label)

    key_cols = ["window_start", "symbol"]
    revisions = pivot_entries_by_label(
        decode_stats(messages).dropna(subset=key_cols), labels
    )
    return (
        revisions.groupBy(*key_cols)
        .agg(*map(get_latest_revision, labels))
        .dropna(how="all", subset=list(labels))
    )


def get_latest_stats(
    messages: DataFrame,
    labels: Sequence[str] = WINDOW_LABELS,
    values: Sequence[str] = STATS_VALUES,
) -> DataFrame:
    """Return the result of :func:`get_latest_windows` unpivoted to one row per window."""
    return unpivot_labels(
        get_latest_windows(messages, labels, values), labels, "entry"
    ).select(*STATS_KEY, "entry.*")


def score_documents(
    messages: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Return the documents that result from upserting score messages: the latest score for each key."""
    return to_score_documents(decode_scores(messages), labels)


def to_score_documents(
    decoded: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Build the same documents as :func:`score_documents` from already decoded messages."""
    latest = get_latest_entries(
        filter_routable_entries(explode_entries(decoded, "zscores"), SCORE_KEY, labels),
        SCORE_KEY,
        ["zscore_price"],
    )
    return latest.withColumn("doc_id", F.col("score_time"))


def collect_entries(
    values: Sequence[str], labels: Sequence[str] = WINDOW_LABELS
) -> Column:
    """Aggregate rows into a message's array of ``window`` and ``values``, sorted by window length, then value.

    Entries whose label is not in ``labels`` sort first.
    """
    entry = F.struct(F.col("window_label").alias("window"), *values)
    rank = F.array_position(F.lit(list(labels)), F.col("window_label"))
    return F.sort_array(
        F.collect_list(F.struct(rank.alias("rank"), entry.alias("entry")))
    )["entry"]


def build_entry_array(
    labels: Sequence[str], values: Callable[[Column], Sequence[Column]]
) -> Column:
    """Build a message's array with one struct of ``window`` and ``values`` per non-null label column."""
    entries = [
        F.array(F.struct(F.lit(label).alias("window"), *values(F.col(label))))
        for label in labels
    ]
    return F.concat(
        *[
            F.when(F.isnull(label), F.array()).otherwise(entry)
            for label, entry in zip(labels, entries)
        ]
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Format ``event_time`` as an ISO string and add the encoded price message as ``msg_value``."""
    return ticks.withColumn(
        "event_time", format_iso_timestamp("event_time")
    ).withColumn("msg_value", encode_body(*TICK_BODY_SCHEMA))


def encode_stats(stats: DataFrame) -> DataFrame:
    """Add the encoded statistics message as ``msg_value`` to rows of ``window_start, symbol, windows``."""
    return stats.withColumn(
        "msg_value",
        encode_body(
            format_iso_timestamp("window_start").alias("timestamp"), "symbol", "windows"
        ),
    )


def encode_scores(scores: DataFrame) -> DataFrame:
    """Add the encoded score message as ``msg_value`` to rows of ``score_time, symbol, zscores``."""
    return scores.withColumn(
        "msg_value",
        encode_body(F.col("score_time").alias("timestamp"), "symbol", "zscores"),
    )


def compact_stats(
    messages: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Compact statistics to one message per symbol and window start, keeping each label's latest revision."""
    windows = build_entry_array(
        labels, lambda latest: [latest[name].alias(name) for name in STATS_VALUES]
    )
    return encode_stats(
        get_latest_windows(messages, labels).select(
            "window_start", "symbol", windows.alias("windows")
        )
    )


def export_scores(
    documents: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Encode the stored ``documents`` as one score message per symbol and ``score_time`` string."""
    grouped = documents.filter(has_label(labels)).groupBy("symbol", "score_time")
    return encode_scores(
        grouped.agg(collect_entries(["zscore_price"], labels).alias("zscores"))
    )


@cache
def _decoder(topic: str) -> Column:
    """Return the expression that decodes a topic's ``msg_value``. Cached, as building it takes hundreds of JVM calls."""
    body = F.col("msg_value")
    return (
        decode_tick_body(body)
        if topic == "price"
        else decode_nested_body(body, BODY_SCHEMAS[topic])
    )


def _unpack_body(messages: DataFrame, fields: Column) -> DataFrame:
    return messages.select("*", expand_struct(fields)).drop("msg_value")
