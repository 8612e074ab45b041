"""Apply vectorized functions to a column in batches sized by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
    batch_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing existing columns of the same name.

    ``compute`` is called once per task with an iterator of ``input_col`` batches. For each batch, it yields
    one array per output column. Only ``input_col`` is sent to the Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            to_struct_array,
            compute(
                part for batch in batches for part in split_by_bytes(batch, batch_bytes)
            ),
        )

    # Wrap the UDF in a generator (inline) so that filtering on a new column cannot make Spark evaluate it twice.
    return df.select(
        *columns_except(df, output_schema.names),
        F.inline(F.array(compute_udf(input_col))),
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the column names of ``df`` not in ``names``, backtick-quoted so that any name is safe to select."""
    excluded = {name.lower() for name in names}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def split_by_bytes(values: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split a string or list array into slices of similar byte size, each at most one value over the limit."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return (
        values[start:end] for start, end in iter_balanced_slices(sizes, batch_bytes)
    )


def iter_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for the fewest similarly sized slices that fit ``limit``, ignoring their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    total = int(sizes.sum(dtype=np.int64))
    split_points = np.linspace(0, total, max(1, -(-total // limit)), endpoint=False)
    return pairwise(
        np.unique(
            np.append(np.searchsorted(offsets, split_points), len(sizes))
        ).tolist()
    )
