"""Column expressions for numeric validation, parsing and sort keys."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"(?i)\A\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|infinity)\s*\z"


def is_finite(number: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null input."""
    # Spark orders NaN above infinity.
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid.

    A sign, an exponent, surrounding whitespace, NaN and Infinity are allowed. A plain cast would also
    accept Java-specific literals such as ``1.5f`` and ``0x1p3``.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def pack_sort_key(major: Column, minor: Column, minor_bits: int = 64) -> Column:
    """Pack two integers into a single numeric key that sorts like ``(major, minor)``.

    A struct would give the same order, but would force Spark to use a sort-based aggregation over all input rows.
    """
    return major * F.lit(Decimal(2**minor_bits)) + minor
