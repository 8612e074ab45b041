"""Validate raw ticker responses and convert them to ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.functions.bodies import parse_object, expand_struct
from tickpane.functions.numbers import parse_number
from tickpane.functions.times import floor_time
from tickpane.windows import HOUR, TICK_INTERVAL

# Fast path: nearly every response matches this pattern and can skip JSON parsing.
_STANDARD_RESPONSE_PATTERN = r'\A\{"symbol":"[\w./-]*+","price":"\d++\.\d++"\}\z'


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``price``, or a rejection ``reason`` if it has none.

    The reasons are ``not_json`` (no complete JSON object), ``no_price`` (the top-level field is
    missing or null) and ``bad_price`` (neither a number nor a numeric string).
    """
    payload = F.col("payload")
    parsed_payload = F.col("answer")
    fast_path_price = F.when(
        payload.rlike(_STANDARD_RESPONSE_PATTERN),
        F.substring_index(F.substring_index(payload, '"', 8), '"', -1),
    )
    fast_parsed = responses.select(
        "*",
        expand_struct(F.struct(fast_path_price.cast("double").alias("usual_price"))),
    )
    full_parse = F.when(
        F.isnull("usual_price"), parse_object(payload, {"price": "STRING"})
    )
    parsed = fast_parsed.select(
        "*", expand_struct(F.struct(full_parse.alias("answer")))
    )

    # An unquoted NaN or Infinity is not preserved when parsed as STRING, so fall back to parsing as DOUBLE.
    fallback_price = F.when(
        parsed_payload["price"].isNotNull(),
        parse_object(payload, {"price": "DOUBLE"})["price"],
    )
    price = F.coalesce(
        "usual_price", parse_number(parsed_payload["price"]), fallback_price
    )
    reject_reason = (
        F.when(parsed_payload.isNull(), "not_json")
        .when(parsed_payload["price"].isNull(), "no_price")
        .otherwise("bad_price")
    )
    return parsed.select(
        *responses.columns,
        price.alias("price"),
        F.when(price.isNull(), reject_reason).alias("reason"),
    )


def get_accepted_ticks(
    validated: DataFrame, step: timedelta = TICK_INTERVAL
) -> DataFrame:
    """Return one tick per valid response, using the requested symbol and the receive time floored to ``step``."""
    accepted = validated.filter(F.isnull("reason"))
    return accepted.select(
        "symbol", "price", floor_time("received_at", step).alias("event_time")
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the rejected responses unchanged, along with their rejection reason."""
    return validated.filter(F.isnotnull("reason")).select(
        "quote_id", "symbol", "received_at", "payload", "reason"
    )


def compute_poll_health(responses: DataFrame) -> DataFrame:
    """Count responses, rejections by reason and symbol mismatches per symbol and hour.

    Mismatched responses are still accepted, so they add another symbol's price to the requested symbol's ticks.
    """
    reason = F.col("reason")
    reject_counts = [
        F.count_if(reason == code).alias(f"n_{code}")
        for code in ("not_json", "no_price", "bad_price")
    ]
    is_symbol_mismatch = reason.isNull() & (
        F.get_json_object("payload", "$.symbol") != F.col("symbol")
    )
    hourly_groups = validate_responses(responses).groupBy(
        "symbol", floor_time("received_at", HOUR).alias("hour_start")
    )
    return hourly_groups.agg(
        F.count("*").alias("n_responses"),
        *reject_counts,
        F.count_if(is_symbol_mismatch).alias("n_other_symbol"),
    )
