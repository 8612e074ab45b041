"""UTC timestamp arithmetic, independent of the Spark session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpane.schemas import TIMESTAMP_FORMAT
from tickpane.windows import DAY

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# Fill in the components that shorter ISO-8601 forms omit: time of day, seconds and time zone.
_ISO_NORMALIZATION_RULES = (
    (r"\A(\d{4}-\d\d-\d\d)\z", "$1T00:00"),
    (r"([T ]\d\d:\d\d)(?!:)", "$1:00"),
    (r"([T ][\d:.]+)\z", "$1Z"),
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta.resolution


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for watermarks, triggers and session windows."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def bucket_number(time: Column | str, bucket_duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket that contains ``time``."""
    return floor_div(F.unix_micros(time), to_micros(bucket_duration))


def bucket_start(bucket_index: Column, bucket_duration: timedelta) -> Column:
    """Return the start timestamp of a bucket; the inverse of :func:`bucket_number`."""
    return F.timestamp_micros(bucket_index * to_micros(bucket_duration))


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step`` since the epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(step)))


def micros_into_bucket(time: Column | str, step: timedelta) -> Column:
    """Return the offset of ``time``, in microseconds, within its epoch-aligned bucket of length ``step``."""
    return F.pmod(F.unix_micros(time), to_micros(step))


def is_epoch_aligned(time: Column | str, step: timedelta) -> Column:
    """Check whether ``time`` is a multiple of ``step`` since the epoch."""
    return micros_into_bucket(time, step) == 0


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(bucket_number(time, DAY).cast("int"))


def wall_clock_as_utc(time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` column to a timestamp, interpreting it as UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, time))


def format_iso_timestamp(time: Column | str) -> Column:
    """``time`` as UTC text with three decimals, such as ``2025-03-01T00:00:09.900Z``."""
    # date_format always uses the session time zone, whereas to_csv takes the time zone as an option.
    text = F.to_csv(
        F.struct(time), {"timeZone": "UTC", "timestampFormat": TIMESTAMP_FORMAT}
    )
    return F.when(F.isnotnull(time), text)


def parse_iso(text: Column) -> Column:
    """Parse ISO-8601 ``text`` as a timestamp (UTC unless it has an offset), returning null if it is invalid."""
    normalized = text
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    validated = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        normalized.rlike(_ISO_TIMESTAMP_PATTERN), normalized
    )
    return validated.try_cast("timestamp")
