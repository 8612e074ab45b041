"""Operations on ordered rows: running maxima and run IDs (gaps and islands)."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickpane.operators.skew import GROUP_LIMIT

_MAX_CHUNKS = 20_000


def with_preceding_max(
    df: DataFrame, order_col: str, value_col: str, chunk_rows: int = GROUP_LIMIT
) -> DataFrame:
    """Add ``front``: the maximum ``value_col`` over all rows with a lower ``order_col``, which must be unique.

    An unpartitioned window would run in a single task. Instead, rows are split at the quantiles of
    ``order_col`` into chunks of about ``chunk_rows`` rows, regardless of its distribution, and the running
    maximum is computed per chunk. The maximum of earlier chunks comes from a broadcast table with one row
    for each of at most ``_MAX_CHUNKS`` chunks. ``df`` is scanned several times, so it should be materialised.
    """
    target_chunks = max(
        math.ceil(df.count() / chunk_rows),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    n_chunks = min(target_chunks, _MAX_CHUNKS)
    quantiles = df.approxQuantile(
        order_col, [i / n_chunks for i in range(1, n_chunks)], 0.25 / n_chunks
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    chunked = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="chunk"
    ).transform(df)

    def running_max(window_spec: WindowSpec) -> Column:
        return F.max(value_col).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    chunk_maxima = chunked.groupBy("chunk").agg(F.max(value_col).alias(value_col))
    prefix_maxima = chunk_maxima.select(
        "chunk", running_max(Window.orderBy("chunk")).alias("carried")
    )
    with_local_max = chunked.withColumn(
        "front", running_max(Window.partitionBy("chunk").orderBy(order_col))
    )
    preceding_max = F.greatest("carried", "front").alias("front")
    return with_local_max.join(F.broadcast(prefix_maxima), "chunk").select(
        *df.columns, preceding_max
    )


def assign_run_ids(
    df: DataFrame, window_spec: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a ``run`` ID that increments, in ``window_spec`` order, at each row where ``continues_run`` is false or null."""
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = df.withColumn("run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("run").over(cumulative_window))
