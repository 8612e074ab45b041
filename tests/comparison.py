"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickpane.plans.catalog import discover_queries
from tickpane.plans.plain_sql import get_plain_sql

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-13
SCORE_TOLERANCE = 1e-6


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a recorded feed."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a catalog query's reference SQL against a recorded feed in DuckDB."""
    return (
        connect(data_dir)
        .sql(get_plain_sql(discover_queries()[query_name]))
        .to_arrow_table()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (
        _normalize_and_sort(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            is_score = name.startswith("z") or name.endswith("_z")
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            tolerance = SCORE_TOLERANCE if is_score else ABSOLUTE_TOLERANCE
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                RELATIVE_TOLERANCE,
                tolerance,
                err_msg=name,
            )
            if name == "std_price":
                assert pc.equal(actual_col, 0).equals(
                    pc.equal(expected_col, 0)
                ), "equal prices need a deviation of exactly 0"
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort by the non-float columns, then the float columns."""
    timestamp_type = pa.timestamp("us", "UTC")
    normalized_columns = [
        column.cast(timestamp_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(normalized_columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
