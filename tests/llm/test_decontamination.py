"""Tests that winnowing finds every occurrence of a benchmark n-gram."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import queries
from tickpane.llm.decontamination import detect_contamination, drop_contaminated
from tickpane.llm.joins import BROADCAST_BYTES

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_overlap_report_matches_brute_force(spark, odd_corpus):
    docs = read_corpus_rows(odd_corpus)
    items = [tuple(item.values()) for item in read_corpus_rows(odd_corpus, "benchmark")]
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_words": n_words,
            "n_hit": n_hit,
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            "contaminated": n_hit > 0 and 20 * n_hit >= n_words,
        }
        for doc, (n_words, n_hit, item_ids) in zip(
            docs,
            brute_force.find_benchmark_matches([doc["text"] for doc in docs], items),
        )
    ]
    assert any(row["contaminated"] for row in expected)
    assert (
        collect_sorted_by_id(queries.benchmark_overlap(spark, odd_corpus)) == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_detects_items_of_any_length_despite_hash_ties(spark, broadcast_bytes):
    rng = random.Random(5)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é-"], k=n_words))

    items = [(n, generate_repetitive_text(n)) for n in range(4, 22)] + [
        (30, "Solo"),
        (31, "two Words"),
        (32, "a " * 20),
        (33, "x y z"),
    ]
    items += [
        (40, None),
        (41, "?!"),
        (None, "no id at all"),
        items[8],
        (9, "another text"),
    ]
    texts = [
        f"{generate_repetitive_text(rng.randrange(9))} {text or ''} {generate_repetitive_text(rng.randrange(9))}"
        for _, text in items * 4
    ]
    texts += [text for _, text in items] + [
        generate_repetitive_text(3000),
        "a " * 50,
        "É solo",
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    report_df = detect_contamination(
        make_documents_df(spark, texts), benchmark, broadcast_bytes=broadcast_bytes
    )

    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_id(report_df)
    ]
    assert actual == brute_force.find_benchmark_matches(texts, items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    texts = [
        f"{passage} {generate_text(1, 247)}",
        f"{passage} {generate_text(1, 248)}",
        None,
        passage,
        passage,
        "ok",
        passage,
        "ok",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [0, 1, 2, 3, 3, 3, None, None]),
        "doc",
        "words",
        "n_hit",
        "window",
    )

    decontaminated_df = drop_contaminated(
        docs, spark.createDataFrame([(1, passage)], BENCHMARK_SCHEMA)
    )

    assert decontaminated_df.columns == docs.columns
    expected = [(1, texts[1]), (2, None), (3, "ok"), (None, "ok")]
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(decontaminated_df)
    ] == expected
