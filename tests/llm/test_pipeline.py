"""Tests for each pipeline stage against its input, and for all queries on an empty corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import queries
from tickpane.sources.scratch import materialise


def test_each_stage_processes_full_output_of_previous_stage(spark, odd_corpus):
    source_df = queries.read_table(spark, odd_corpus)
    null_id_df = source_df.filter("doc_id = 1").withColumns(
        {"doc_id": F.lit(None).cast("long"), "text": F.lit("no id")}
    )
    docs = with_conflicting_columns(
        source_df.union(source_df.filter("doc_id < 5")).union(null_id_df),
        "score",
        "kept",
        "others",
        "ids",
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, odd_corpus), name)
        *rows, last_row = collect_sorted_by_id(docs)
        assert last_row["doc_id"] is None
        stage_outputs.append(rows)
    non_toxic, near_deduped, substring_deduped, decontaminated, encoded = stage_outputs

    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_corpus_rows(odd_corpus, "labels")
    }
    retained_labels = [
        labels[doc_id]
        for doc_id in {row["doc_id"] for row in non_toxic}
        if doc_id in labels
    ]
    assert retained_labels.count(1) <= 0.2 * sum(labels.values())
    assert retained_labels.count(0) >= 0.98 * list(labels.values()).count(0)

    components = brute_force.find_components(
        {row["doc_id"]: brute_force.simhash(row["text"]) for row in non_toxic}
    )
    assert [row["doc_id"] for row in near_deduped] == sorted(set(components.values()))

    expected = {}
    for row, mask in zip(
        near_deduped,
        brute_force.compute_duplicate_byte_masks(
            [(row["doc_id"], row["text"]) for row in near_deduped]
        ),
    ):
        duplicate_flags = iter(mask)
        retained_text = "".join(
            char
            for char in row["text"] or ""
            if not sum(next(duplicate_flags) for _ in char.encode())
        )
        if not any(mask):
            expected[row["doc_id"]] = row
        elif retained_text:
            expected[row["doc_id"]] = row | {
                "text": retained_text,
                "n_chars": len(retained_text),
            }
    assert substring_deduped == list(expected.values())

    items = [tuple(item.values()) for item in read_corpus_rows(odd_corpus, "benchmark")]
    matches = brute_force.find_benchmark_matches(
        [row["text"] for row in substring_deduped], items
    )
    assert decontaminated == [
        row
        for row, (n_words, n_hit, _) in zip(substring_deduped, matches)
        if not n_hit or 20 * n_hit < n_words
    ]

    reference_tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    expected_encodings = reference_tokenizer.encode_batch(
        [row["text"] or "" for row in decontaminated], add_special_tokens=False
    )
    assert [row["ids"] for row in encoded] == [
        encoding.ids for encoding in expected_encodings
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.token_counts,
        queries.balanced_shards,
        queries.document_languages,
        queries.quality_verdicts,
        queries.benchmark_overlap,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
