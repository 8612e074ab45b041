"""An append-only directory of Parquet segments with idempotent micro-batch writes."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import write_parquet

# Each write task assigns offsets from its own range, so tasks need no coordination.
_OFFSETS_PER_TASK = 1 << 28
# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


class BatchId(NamedTuple):
    """Identifies a writer's micro-batch, so that a sink can detect a replay after a restart."""

    writer: str
    number: int


class SegmentFolder:
    """A directory with one Parquet subdirectory per append, named ``segment=<last offset>_<writer>_<batch>``.

    A segment is written to a hidden staging directory and then renamed, so readers never see a partial write.
    Like a streaming checkpoint, this requires storage with atomic renames and one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._files.ensure_folder()

    def append(
        self, df: DataFrame, offset_column: str, batch_id: BatchId | None = None
    ) -> bool:
        """Append ``df`` with unique offsets above all existing ones, and return whether any rows were added.

        A replayed or empty batch adds nothing.
        """
        writer_id, batch_number = batch_id or BatchId(uuid.uuid4().hex, 0)
        if self._files.last_match(f"segment=*_{writer_id}_{batch_number}"):
            # A stream's state and watermark advance only if the batch is computed.
            df.write.save(format="noop", mode="append")
            return False
        last_segment = self._files.last_match("segment=*")
        first_offset = (
            int(last_segment.removeprefix("segment=").partition("_")[0]) + 1
            if last_segment
            else 0
        )
        indexed_df = df.withColumn(offset_column, _offset_within_batch() + first_offset)

        staging_dir = f"_draft-{uuid.uuid4().hex}"
        staging_path = f"{self._path}/{staging_dir}/rows"
        write_parquet(indexed_df, staging_path)
        offsets = (
            self._spark.read.schema(indexed_df.schema)
            .parquet(staging_path)
            .select(offset_column)
        )
        last_row = offsets.orderBy(F.desc(offset_column)).first()
        if last_row is not None:
            self._files.move(
                f"{staging_dir}/rows",
                f"segment={last_row[0]:019d}_{writer_id}_{batch_number}",
            )
        self._files.discard(staging_dir)
        return last_row is not None


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def _offset_within_batch() -> Column:
    overflow = F.raise_error(
        f"a task may append at most {_OFFSETS_PER_TASK} rows; repartition them first"
    )
    offset = (
        F.spark_partition_id().cast("long") * _OFFSETS_PER_TASK
        + row_index_in_partition()
    )
    return F.when(row_index_in_partition() < _OFFSETS_PER_TASK, offset).otherwise(
        overflow
    )
