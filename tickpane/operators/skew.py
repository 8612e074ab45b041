"""Data skew utilities that distribute high-volume symbols across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickpane.functions.times import bucket_number, floor_div
from tickpane.session import get_shuffle_partitions
from tickpane.sources.scratch import materialise

# Groups up to this many rows are processed in a single task; larger ones use a distributed code path.
GROUP_LIMIT = 500_000

GroupFunction = Callable[[pa.Table], Mapping[str, ArrayLike]]
BlockFunction = Callable[[pa.Table, range], Mapping[str, ArrayLike]]


@dataclass(frozen=True)
class TimeBlocks:
    """Partitions each symbol's series into blocks of ``size`` consecutive values of the ``position`` column.

    Ordered operations then run per symbol and block. Rows near a boundary are replicated into the neighbouring
    block as overlap, so operations can read ``look_back`` positions back and ``look_ahead`` positions ahead.
    """

    position: str
    size: int
    look_back: int = 0
    look_ahead: int = 0

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add the ``block`` column and replicate overlap rows into neighbouring blocks."""
        position = F.col(self.position)
        first_block = floor_div(position - self.look_ahead, self.size)
        last_block = floor_div(position + self.look_back, self.size)
        return rows.withColumn("block", F.explode(F.sequence(first_block, last_block)))

    @property
    def in_order(self) -> WindowSpec:
        """The window spec partitioned by block and symbol and ordered by position."""
        return Window.partitionBy("block", "symbol").orderBy(self.position)

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows added by :meth:`spread`."""
        return rows.where(floor_div(F.col(self.position), self.size) == F.col("block"))

    def with_columns(self, rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add ``columns`` that are window functions over :attr:`in_order`."""
        return self.own_rows(self.spread(rows).withColumns(columns))

    def apply(
        self,
        rows: DataFrame,
        function: BlockFunction,
        columns: Mapping[str, str],
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Apply ``function`` to each block, returning ``symbol`` and the output ``columns`` (name to SQL type).

        ``function`` runs on an executor and receives the block's sorted rows, including overlap rows, and the
        block's position range, excluding the overlap. The caller must ensure that rows per block are bounded.
        """
        position, size = self.position, self.size

        def compute_block(block_rows: pa.Table) -> Mapping[str, ArrayLike]:
            block = block_rows["block"][0].as_py()
            sorted_rows = block_rows.drop_columns(["block", "symbol"]).sort_by(position)
            return function(sorted_rows, range(block * size, (block + 1) * size))

        return apply_to_groups(
            self.spread(rows), ["block", "symbol"], compute_block, columns, n_tasks
        ).drop("block")


def apply_to_groups(
    rows: DataFrame,
    keys: list[str],
    function: GroupFunction,
    columns: Mapping[str, str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``function`` to each group, returning the ``keys`` and the output ``columns`` (name to SQL type).

    The caller must ensure that keys are non-null and that rows per group are bounded.
    """
    column_types = dict(rows.select(keys).dtypes) | dict(columns)
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_groups(remaining: pa.Table) -> pa.Table:
        remaining, results = remaining.drop_columns("key_hash"), []
        while len(remaining):
            key = {name: remaining[name][0] for name in keys}
            key_mask = reduce(
                pc.and_,
                [pc.equal(remaining[name], value) for name, value in key.items()],
            )
            result = pa.table(function(remaining.filter(key_mask))).select(
                list(columns)
            )
            key_columns = [pa.repeat(value, len(result)) for value in key.values()]
            results.append(
                pa.table([*key_columns, *result.columns], schema=arrow_schema)
            )
            remaining = remaining.filter(pc.invert(key_mask))
        return pa.concat_tables(results)

    # Spark sorts a numeric hash faster than string keys; hash collisions are resolved within the task.
    # Set the partition count explicitly: Spark would run a small input as one task, even if it is compute-heavy.
    n_tasks = n_tasks or get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.withColumn("key_hash", F.xxhash64(*keys)).repartition(
        n_tasks, "key_hash"
    )
    return partitioned.groupBy("key_hash").applyInArrow(compute_groups, schema)


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions needed to average at most ``GROUP_LIMIT`` rows each.

    Spark coalesces small partitions but never exceeds the session's setting, so partition size would otherwise
    grow with the table. This triggers a count of ``rows``, which is cheap for a stored table.
    """
    return max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(rows.count() / GROUP_LIMIT)
    )


def large_groups(
    rows: DataFrame, keys: Sequence[Column | str], limit: float
) -> DataFrame | None:
    """Return the ``keys`` and ``n_rows`` of groups with more than ``limit`` rows, or None if there are none.

    The result is materialised so that Spark knows its size when deciding whether to broadcast it.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    skewed_keys = materialise(
        group_sizes.where(F.col("n_rows") > limit), "large-groups"
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those in groups of at most ``limit`` rows and those in larger groups (None if empty)."""
    return _split(rows, large_groups(rows, keys, limit), list(keys))


def split_skewed_symbols(
    ticks: DataFrame, period: timedelta, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``ticks`` into symbols that never exceed ``limit`` ticks per ``period`` and the rest (None if empty)."""
    skewed_keys = large_groups(
        ticks, [bucket_number("event_time", period).alias("period"), "symbol"], limit
    )
    return _split(ticks, skewed_keys, ["symbol"])


def _split(
    rows: DataFrame, skewed_keys: DataFrame | None, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    if skewed_keys is None:
        return rows, None
    return rows.join(skewed_keys, keys, "left_anti"), rows.join(
        skewed_keys, keys, "left_semi"
    )
