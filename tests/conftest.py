"""Shared Spark session and feed fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_feed
from tests.odd_feed import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")

# These settings do not affect results. They let streaming queries share the codegen cache and avoid the
# subprocesses Hadoop spawns for every local file operation.
_FAST_TEST_CONFIG = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a large, fractional-hour UTC offset, to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=_FAST_TEST_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_feed() -> str:
    """A recorded feed of about 3,000 ticks."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_feed() -> str:
    """A recorded feed of about 30,000 ticks."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A synthetic feed covering edge cases."""
    return write_feed(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A feed whose tables are all empty."""
    return write_feed(tmp_path_factory.mktemp("empty"), {})
