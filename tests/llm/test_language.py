"""Tests for language identification: held-out accuracy, mixed-language spans and Viterbi against brute force."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import language, queries
from tickpane.llm.ragged import RaggedArray

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu".split(),
    "lo": "lom ber sen ol dre".split(),
    "zh": "жа бо ри ну".split(),
}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (lang, generate_text(1, 500, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [(None, "ignored"), ("ka", None)]
    return language.fit_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_predicts_language_of_held_out_documents(spark, odd_corpus):
    pairs = list(
        zip(
            read_corpus_rows(odd_corpus),
            collect_sorted_by_id(queries.document_languages(spark, odd_corpus)),
            strict=True,
        )
    )
    for doc, row in pairs:
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        assert 0 <= row["score"] <= 1
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for doc, row in pairs
                if row["held_out"] and doc["lang"]
            ]
        )
        >= 0.98
    )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [
        ("lo", generate_text(2, 20, SYLLABLES["lo"])),
        ("zh", "Жабо"),
        ("ka", generate_text(3, 60, SYLLABLES["ka"])),
    ]
    text = "🙂 " + ", 12 ".join(segment for _, segment in segments) + "."

    (row,) = collect_sorted_by_id(
        language.identify_languages(make_documents_df(spark, [text]), model)
    )

    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == segments
    assert row["lang_pred"] == "ka" and 0.5 < row["score"] < 0.9


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 ́ !", "日本語", "kati tuka ol kiku taka", "жа", "жа"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [0, 1, 2, 3, 4, None, None]),
        "score",
        "spans",
        "lang",
    )
    rows = collect_sorted_by_id(language.identify_languages(docs, model))
    assert [(row["lang_pred"], row["score"], row["spans"]) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert rows[3]["lang_pred"] in SYLLABLES
    assert [span["lang"] for span in rows[4]["spans"]] == ["ka"]
    assert [(row["lang_pred"], row["score"]) for row in rows[5:]] == [("zh", 1)] * 2


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(*[st.integers(-9, 0)] * 3), max_size=5), max_size=4))
def test_viterbi_finds_optimal_path(score_sequences):
    def score_path(emissions, labels):
        return sum(
            word_scores[label] for word_scores, label in zip(emissions, labels)
        ) - 4 * sum(a != b for a, b in pairwise(labels))

    flat_scores = np.array(
        [word_scores for emissions in score_sequences for word_scores in emissions],
        np.float32,
    ).reshape(-1, 3)
    scores = RaggedArray.of_lengths(
        flat_scores, np.array([len(emissions) for emissions in score_sequences], int)
    )
    decoded_paths = (
        scores.holding(language.viterbi_decode(scores, switch_penalty=4))
        .to_lists()
        .to_pylist()
    )
    for emissions, labels in zip(score_sequences, decoded_paths, strict=True):
        assert score_path(emissions, labels) == max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
