"""Shared corpus directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="session")
def corpus() -> str:
    """A corpus of 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """A corpus of 10,000 documents, large enough to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_corpus(corpus: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The base corpus followed by edge-case documents with null language and source."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    tables = {name: pq.read_table(f"{corpus}/{name}.parquet") for name in TABLES}
    docs = tables["documents"].sort_by("doc_id")
    edge_case_rows = [
        {"doc_id": 10**12 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables["documents"] = pa.concat_tables(
        [docs, pa.Table.from_pylist(edge_case_rows, docs.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(corpus: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus whose tables are all empty."""
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
