"""Helpers for the caller's Spark session. The library restores any configuration that it changes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM) rather than on a cluster."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs. A streaming query keeps the values it was started with."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use where adaptive query execution does not apply.

    This is the session's configured value, capped at the core count in local mode, where more brings no benefit.
    """
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if runs_locally(spark)
        else n_partitions
    )


def filter_unset_configs(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the configs in ``values`` that are not already set on the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
