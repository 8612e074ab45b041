"""Batch and streaming Parquet readers with an explicit schema, and a Parquet writer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickpane.session import settings, filter_unset_configs

# Spark's default, INT96, is slower and has no column statistics for predicate pushdown.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Maximum bytes of backlog to process between checkpoints, for jobs whose result does not depend on batching.
BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a single Parquet file or a directory tree of Parquet files."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all existing files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, skip_missing: bool = False, max_bytes: int | None = None
    ) -> DataFrame:
        """Read existing and newly arriving files as a streaming DataFrame.

        With ``skip_missing``, a file deleted before it is read does not fail the stream. With ``max_bytes``, each
        micro-batch reads the oldest files up to that size (at least one file) and leaves the rest for later batches.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "ignoreMissingFiles", skip_missing
        )
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self.path, recursiveFileLookup=True)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Write ``df`` to ``path`` as Parquet. Fail if the path exists, unless ``append`` is set."""
    # Unlike prices, computed doubles have high cardinality, so dictionary encoding only adds overhead.
    computed_cols = [
        name for name, sql_type in df.dtypes if sql_type == "double" and name != "price"
    ]
    options = {f"parquet.enable.dictionary#{name}": "false" for name in computed_cols}
    with settings(
        df.sparkSession, filter_unset_configs(df.sparkSession, PARQUET_TIMESTAMP_CONF)
    ):
        df.write.options(**options).parquet(
            path, "append" if append else "error", partitionBy=list(partition_by)
        )
