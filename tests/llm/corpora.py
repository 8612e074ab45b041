"""Helpers for building and reading small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ko mi ra tu ne so li pe da vu gé zö".split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate text from random synthetic words with little repetition."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "One two",
    "One two",
    "ONE two Three",
    "12345 !!! ...",
    "it's  they'RE we'll 'd ''s\x1c\x85x",
    "<|endoftext|>in<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul é ́ ẞ ǅ ﬁ ½ ٣",
    "日本語のテキスト 🙂👩‍👩‍👧 привет",
    "nul\x00 in\x00side \x00",
    "line\nline\r\n\n \nline\n \nline\r",
    "a" * 3000,
    "ab " * 2000,
    generate_text(1, 2000).replace(" ", ""),
    generate_text(2, 40_000),
]


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with three partitions. Ids default to a sequence starting at 0."""
    texts = list(texts)
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in (*column_names, "odd.`name"))
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by ``doc_id``, nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def read_corpus_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table from a corpus directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
