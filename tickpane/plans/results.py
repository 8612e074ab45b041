"""Helpers for writing and publishing batch query results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickpane.sources.scratch import create_scratch_dir
from tickpane.sources.tables import Table
from tickpane.sources.topics import open_topic


def write_and_read_back(
    df: DataFrame, output: str | None, *partition_by: str
) -> DataFrame:
    """Overwrite the table at ``output``, or a new scratch table, with ``df``, and read it back."""
    spark = df.sparkSession
    table = Table(
        spark, output or create_scratch_dir(spark, "result"), df.schema, partition_by
    )
    table.replace(df)
    return table.read()


def publish_and_read_back(messages: DataFrame, output: str | None) -> DataFrame:
    """Publish ``messages`` to the topic at the address ``output``, or to a new scratch topic, and return them."""
    spark = messages.sparkSession
    open_topic(spark, output or create_scratch_dir(spark, "topic")).publish(messages)
    return messages
