"""Working folders on the shared storage that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickpane.session import runs_locally
from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import write_parquet


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    root = _get_shared_root(spark)
    dir_name = f"{prefix}-{uuid.uuid4().hex}"
    fs = FileSystem(spark, root)
    fs.ensure_folder(dir_name)
    fs.discard_at_exit(dir_name)
    return f"{root.rstrip('/')}/{dir_name}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so the result survives executor loss."""
    path = f"{create_scratch_dir(rows.sparkSession, prefix)}/rows"
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickpane-"))
    return spark.sparkContext.getCheckpointDir()
