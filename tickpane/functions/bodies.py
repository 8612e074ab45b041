"""Serialize and deserialize JSON message bodies.

``from_json`` is lenient: it parses ``"12:30"`` as a timestamp on the current date and ``123`` as a string. Its type
coercion is therefore used only on a regex-validated fast path. Other bodies are converted field by field, by JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpane.functions.times import parse_iso
from tickpane.schemas import STATS_BODY_SCHEMA, TICK_BODY_SCHEMA

# Maps each field name to its SQL type, or to the element schema for an array of structs.
Fields = Mapping[str, "str | Fields"]

_READ_OPTIONS = {
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
# Regexes for the value formats that producers emit.
_FAST_PATH_VALUE_PATTERNS = {
    "STRING": r'"[\w.:/-]*+"',
    "DOUBLE": r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?",
    "BIGINT": r"(?:0|[1-9]\d{0,17})",
    "TIMESTAMP": r'"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"',
}
_ISO_TIMESTAMP_LENGTH = len("2025-03-01T00:00:09.900Z")
# Inclusive bounds covering the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_object(text: Column, fields: Fields) -> Column:
    """Parse ``fields`` with ``from_json``, returning null unless ``text`` is exactly one JSON object."""
    # from_json ignores trailing content, so require it to reach a hash sentinel that the input cannot forge.
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    elements = F.from_json(
        wrapped_json,
        f"ARRAY<{_build_struct_ddl({**fields, '_seal': 'BIGINT'})}>",
        _READ_OPTIONS,
    )
    validated = F.filter(
        F.array(elements), lambda parsed: F.get(parsed, 1)["_seal"] == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def decode_body(body: Column, fields: Fields) -> Column:
    """Decode a message body into a struct of ``fields``, or null unless it is a single UTF-8 JSON object.

    Missing or invalid fields become null without affecting the others. String fields require a JSON string. Doubles
    accept a JSON number, or NaN or Infinity with or without quotes. Timestamps accept an ISO-8601 string or integer
    epoch seconds. An array element that is not an object becomes a struct with all fields null.
    """
    variant_schema = {
        name: "VARIANT" if isinstance(data_type, str) else "ARRAY<VARIANT>"
        for name, data_type in fields.items()
    }

    def cast_fields(variants: Column) -> Column:
        columns = [
            _cast_variant(variants[name], data_type).alias(name)
            for name, data_type in fields.items()
        ]
        return F.when(variants.isNotNull(), F.struct(*columns))

    # A variant stores -0.0 as a decimal and loses the sign unless the value is written with an exponent.
    text = F.regexp_replace(
        F.try_validate_utf8(body.cast("string")),
        r'-0\.0(?<=\w": ?-0\.0)(?=[,}])',
        "-0e0",
    )
    return F.transform(F.array(parse_object(text, variant_schema)), cast_fields)[0]


def matches_fast_path(body: Column, fields: Fields) -> Column:
    """Check that a body has exactly ``fields``, in order and in canonical form. Array entries may omit numeric fields."""
    return body.cast("string").rlike(rf"\A{_build_fast_path_pattern(fields)}\z")


def decode_nested_body(body: Column, fields: Fields) -> Column:
    """Decode a statistics or score message like :func:`decode_body`, but several times faster on the fast path."""
    fast_path = F.from_json(
        body.cast("string"), _build_struct_ddl(fields), _READ_OPTIONS
    )
    return F.when(matches_fast_path(body, fields), fast_path).otherwise(
        decode_body(body, fields)
    )


def decode_tick_body(body: Column) -> Column:
    """Decode a tick like :func:`decode_body`, optimized for the price topic, which is by far the largest.

    The fast path extracts fields as substrings at known positions, which is about three times as fast as
    ``from_json``.
    """
    text = body.cast("string")
    fast_path = F.struct(
        F.substring_index(F.substring_index(text, '"', 4), '"', -1).alias("symbol"),
        F.substring_index(F.substring_index(text, ",", 2), ":", -1)
        .try_cast("double")
        .alias("price"),
        F.substring(body, -_ISO_TIMESTAMP_LENGTH - 2, _ISO_TIMESTAMP_LENGTH)
        .cast("string")
        .try_cast("timestamp")
        .alias("event_time"),
    )
    return F.when(matches_fast_path(body, TICK_BODY_SCHEMA), fast_path).otherwise(
        decode_body(body, TICK_BODY_SCHEMA)
    )


def decode_stats_header(body: Column) -> Column:
    """Decode only the ``timestamp`` and ``symbol`` of a statistics message, as :func:`decode_body` would."""
    text = body.cast("string")
    timestamp, symbol = (
        F.substring_index(F.substring_index(text, '"', n_quotes), '"', -1)
        for n_quotes in (4, 8)
    )
    fast_path = F.struct(
        timestamp.try_cast("timestamp").alias("timestamp"), symbol.alias("symbol")
    )
    header_schema = {name: STATS_BODY_SCHEMA[name] for name in ("timestamp", "symbol")}
    return F.when(matches_fast_path(body, STATS_BODY_SCHEMA), fast_path).otherwise(
        decode_body(body, header_schema)
    )


def encode_body(*fields: Column | str) -> Column:
    """Serialize ``fields`` to JSON in the given order, omitting null fields at any depth."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns while blocking predicate pushdown on those columns.

    With a plain projection Spark would copy the struct's expression into every pushed-down filter,
    parsing each body several times.
    """
    return F.inline(F.array(struct))


def _cast_variant(value: Column, data_type: str | Fields) -> Column:
    """Cast a variant or an array of variants to ``data_type``, returning null for an incompatible JSON type."""
    if not isinstance(data_type, str):

        def cast_element(element: Column) -> Column:
            variants = {
                name: F.try_variant_get(element, f"$.{name}", "variant")
                for name in data_type
            }
            return F.struct(
                *[
                    _cast_variant(variants[name], data_type[name]).alias(name)
                    for name in data_type
                ]
            )

        return F.transform(value, cast_element)

    json_type = F.schema_of_variant(value)
    string_value = F.when(json_type == "STRING", value.try_cast("string"))
    integer_value = F.when(json_type == "BIGINT", value.try_cast("bigint"))
    if data_type == "DOUBLE":
        is_number = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | string_value.rlike(
            r"\A(NaN|[+-]?Infinity)\z"
        )
        return F.when(is_number, value.try_cast("double"))
    if data_type == "TIMESTAMP":
        return F.coalesce(
            F.timestamp_seconds(
                F.when(integer_value.between(*_EPOCH_SECONDS_RANGE), integer_value)
            ),
            parse_iso(string_value),
        )
    return {"STRING": string_value, "BIGINT": integer_value}[data_type]


def _build_struct_ddl(fields: Fields) -> str:
    sql_types = {
        name: (
            data_type
            if isinstance(data_type, str)
            else f"ARRAY<{_build_struct_ddl(data_type)}>"
        )
        for name, data_type in fields.items()
    }
    return f"STRUCT<{', '.join(f'{name}: {sql_type}' for name, sql_type in sql_types.items())}>"


def _build_fast_path_pattern(fields: Fields, is_entry: bool = False) -> str:
    def build_value_pattern(data_type: str | Fields) -> str:
        if isinstance(data_type, str):
            return _FAST_PATH_VALUE_PATTERNS[data_type]
        entry_pattern = _build_fast_path_pattern(data_type, is_entry=True)
        return rf"\[{entry_pattern}(?:, ?{entry_pattern})*+\]"

    first_pattern, *other_patterns = [
        f'"{name}": ?{build_value_pattern(data_type)}'
        for name, data_type in fields.items()
    ]
    return (
        r"\{"
        + first_pattern
        + "".join(
            f"(?:, ?{pattern})?+" if is_entry else f", ?{pattern}"
            for pattern in other_patterns
        )
        + r"\}"
    )
