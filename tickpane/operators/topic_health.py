"""Topic profiling: redelivered messages, and the fields and types found in message bodies."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.bodies import matches_fast_path
from tickpane.functions.numbers import pack_sort_key
from tickpane.functions.times import floor_time, millis_between
from tickpane.operators.messages import decode_scores, decode_stats, decode_ticks
from tickpane.schemas import BODY_SCHEMAS
from tickpane.sources.scratch import materialise
from tickpane.windows import HOUR

_DECODERS = {
    "price": (decode_ticks, "event_time"),
    "stats": (decode_stats, "window_start"),
    "score": (decode_scores, "score_time"),
}
_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "text",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def count_redeliveries(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages and redeliveries per topic and arrival hour, with the delay since the first delivery.

    Bodies are compared by SHA-256 hash. A message without a symbol or a time never counts as a redelivery, since
    identical malformed bodies may be sent independently.
    """

    def hash_messages(topic: str) -> DataFrame:
        decode, time_col = _DECODERS[topic]
        decoded = decode(
            topics[topic].withColumn("body", F.unhex(F.sha2("msg_value", 256)))
        )
        body_hash = F.when(F.isnotnull("symbol") & F.isnotnull(time_col), F.col("body"))
        return decoded.select(
            F.lit(topic).alias("topic"),
            body_hash.alias("body"),
            "arrived_at",
            "msg_offset",
        )

    messages = materialise(
        reduce(DataFrame.union, map(hash_messages, topics)), "message-digests"
    )
    first_offset = F.min_by(
        "msg_offset", pack_sort_key(F.unix_micros("arrived_at"), F.col("msg_offset"))
    )
    body_counts = messages.groupBy("body", "topic").agg(
        F.count("*").alias("copies"),
        F.min("arrived_at").alias("first_arrival"),
        first_offset.alias("first_offset"),
    )
    duplicate_bodies = materialise(
        body_counts.where(F.col("copies") > 1), "repeated-bodies"
    )
    redeliveries = messages.join(duplicate_bodies, ["body", "topic"]).where(
        F.col("msg_offset") != F.col("first_offset")
    )

    hour = floor_time("arrived_at", HOUR).alias("hour_start")
    delay = millis_between("first_arrival", "arrived_at")
    redelivery_stats = redeliveries.groupBy("topic", hour).agg(
        F.count("*").alias("n_redeliveries"),
        F.count_distinct("first_offset").alias("n_bodies"),
        F.min(delay).alias("min_delay_ms"),
        F.avg(delay).alias("avg_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )
    totals = messages.groupBy("topic", hour).agg(F.count("*").alias("n_messages"))
    return totals.join(redelivery_stats, ["topic", "hour_start"], "left").fillna(
        0, ["n_redeliveries", "n_bodies"]
    )


def profile_json_fields(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return value counts, message counts and first and last seen times per topic, JSON path and type.

    Spark first masks the values in fast-path bodies and groups identical results, so only the few distinct
    templates and the remaining bodies are parsed. A body that is not a JSON object counts as one value of type
    ``unreadable``.
    """

    def extract_templates(topic: str) -> DataFrame:
        body = F.col("msg_value")
        template = F.when(
            matches_fast_path(body, BODY_SCHEMAS[topic]), _mask_json_values(body)
        ).otherwise(body)
        return topics[topic].select(
            F.lit(topic).alias("topic"), template.alias("outline"), "arrived_at"
        )

    @F.pandas_udf(
        "ARRAY<STRUCT<field_path: STRING, value_type: STRING, per_message: BIGINT>>"
    )
    def count_fields(templates: pd.Series) -> pd.Series:
        return templates.map(
            lambda template: [
                (*field, count)
                for field, count in Counter(_iter_json_path_types(template)).items()
            ]
        )

    template_counts = (
        reduce(DataFrame.union, map(extract_templates, topics))
        .groupBy("topic", "outline")
        .agg(
            F.count("*").alias("copies"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    fields = template_counts.select(
        "topic", "copies", "first", "last", F.inline(count_fields("outline"))
    )
    return fields.groupBy("topic", "field_path", "value_type").agg(
        F.sum(F.col("copies") * F.col("per_message")).alias("n_values"),
        F.sum("copies").alias("n_messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def _mask_json_values(fast_path_body: Column) -> Column:
    strings_masked = F.regexp_replace(
        fast_path_body.cast("string"), r'([{,]) ?("\w+":) ?"[^"]*"', '$1$2""'
    )
    return F.regexp_replace(strings_masked, r'": ?[-\d][^,}]*', '":0').cast("binary")


def _iter_json_path_types(body: bytes | None) -> Iterator[tuple[str, str]]:
    """Yield the JSON path and type of the body's root and of every nested value."""
    try:
        root = json.loads((body or b"").decode(), parse_int=float)
    except (ValueError, RecursionError):
        root = None
    if not isinstance(root, dict):
        yield "$", "unreadable"
        return
    stack = [("$", root)]
    while stack:
        path, value = stack.pop()
        yield path.encode(errors="replace").decode(), _TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
