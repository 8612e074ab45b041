"""Tests for text statistics against brute force, and for the weak supervision label model."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import quality, queries
from tickpane.llm.text_statistics import STATISTICS, with_text_statistics


def compute_basic_counts(text: str) -> dict:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def test_counts_are_exact_and_predictions_match_unseen_labels(spark, odd_corpus):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.quality_verdicts(spark, odd_corpus))
    }
    for doc in read_corpus_rows(odd_corpus):
        row, expected = rows_by_id[doc["doc_id"]], compute_basic_counts(
            doc["text"] or ""
        )
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == (not row["base_failed"] and row["quality"] >= 0.5)
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_corpus_rows(odd_corpus, "labels")
    ]
    for target_label in (0, 1):
        is_correct = [
            row["kept"] == target_label
            for label, row in labeled_rows
            if label == target_label and not row["base_failed"]
        ]
        assert np.mean(is_correct) >= 0.95


def test_estimates_rule_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random(20_000) < 0.7, quality.GOOD, quality.BAD)[:, None]
    noisy_labels = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes = np.where(
        rng.random(noisy_labels.shape) < 0.7, noisy_labels, quality.ABSTAIN
    )

    prior, estimated = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )

    assert abs(prior - 0.7) < 0.02
    np.testing.assert_allclose(estimated, accuracies, atol=0.02)


def test_single_failed_rule_does_not_reject_document(spark, corpus):
    model = quality.fit_label_model(
        with_text_statistics(queries.read_table(spark, corpus))
    )
    text_with_prices = (
        "The bakery on the corner sells bread for $3, rolls for $1 and a whole cake for $12. Most of its "
        "customers come early, since the shelves are often empty by noon, and nothing costs more than $20 or $25."
    )
    docs = make_documents_df(
        spark,
        [text_with_prices, "BUY### NOW$$$ " * 40, None, "", text_with_prices],
        [0, 1, 2, 3, None],
    )

    rows = collect_sorted_by_id(
        quality.score_quality(
            with_text_statistics(
                with_conflicting_columns(docs, "n_words", "quality", "kept")
            ),
            model,
        )
    )

    assert [row["kept"] for row in rows] == [True, False, False, False, True]
    assert rows[0]["failed_rules"] == ["symbols"]
    assert all(rows[2][name] == rows[3][name] == 0 for name in STATISTICS)
