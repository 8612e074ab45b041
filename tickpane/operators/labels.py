"""Helpers for converting between wide (column per window label) and long (row per label) formats.

Operators keep windows with the same start in wide format for as long as possible, because a sixth of
the rows is much cheaper to shuffle, sort and join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.times import to_micros
from tickpane.windows import WINDOW_LABELS, parse_duration


def has_label(labels: Sequence[str] = WINDOW_LABELS) -> Column:
    """Check whether ``window_label`` exactly matches one of ``labels``; null for a null label."""
    return F.col("window_label").isin(*labels)


def label_micros(labels: Sequence[str] = WINDOW_LABELS) -> Column:
    """Return the duration of ``window_label`` in microseconds, or null if it is not in ``labels``."""
    return F.coalesce(
        *[
            F.when(F.col("window_label") == label, to_micros(parse_duration(label)))
            for label in labels
        ]
    )


def unpivot_labels(
    wide_df: DataFrame, labels: Sequence[str], value_col: str = "moments"
) -> DataFrame:
    """Unpivot the label columns into rows of ``window_label`` and ``value_col``, dropping null values."""
    id_cols = [
        column for column in wide_df.columns if column not in (*labels, value_col)
    ]
    stack_args = [arg for label in labels for arg in (F.lit(label), F.col(label))]
    stacked = F.stack(F.lit(len(labels)), *stack_args).alias("window_label", value_col)
    return wide_df.select(*id_cols, stacked).filter(F.isnotnull(value_col))
