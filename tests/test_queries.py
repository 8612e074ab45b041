"""Tests that compare each built-in query with its reference SQL."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_reference_query
from tickpane.plans.catalog import discover_queries
from tickpane.plans.plain_sql import get_plain_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("feed", ["small_feed", "odd_feed", "empty_feed"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, feed):
    data_dir = request.getfixturevalue(feed)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_feed(spark, empty_feed, name):
    assert QUERIES[name](spark, empty_feed).collect() == []
