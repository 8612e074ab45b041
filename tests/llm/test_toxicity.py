"""Test the toxicity classifier's held-out accuracy, gradients, calibration and edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import queries, toxicity
from tickpane.llm.ragged import RaggedArray
from tickpane.llm.text_cnn import CnnSettings, TextCnn, train

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_recall_and_false_positive_rate(spark, large_corpus):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.toxicity_scores(spark, large_corpus))
    }
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows_by_id.values()
    )
    held_out_rows = [
        label | row
        for label in read_corpus_rows(large_corpus, "labels")
        if (row := rows_by_id[label["doc_id"]])["held_out"]
    ]
    # Exclude low-quality documents from recall: some are labelled toxic but contain no toxic words.
    recall = np.mean(
        [row["predicted"] for row in held_out_rows if row["toxic"] and row["quality"]]
    )
    false_positive_rate = np.mean(
        [row["predicted"] for row in held_out_rows if not row["toxic"]]
    )
    assert recall >= 0.95 and false_positive_rate <= 0.005


def test_drop_toxic_uses_only_text_and_preserves_other_columns(spark):
    # "grumph" is an insult made up for this test.
    texts = [
        generate_text(seed, 30) + " grumph" * (seed % 4 == 0) for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (8, 0),
    ]
    train_df = make_documents_df(spark, texts).withColumn(
        "lang", F.when(F.col("doc_id") < 200, "xx")
    )
    model = toxicity.fit_toxicity(
        train_df.union(train_df),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_rows=300,
    )

    clean_texts = [None, "", "123", generate_text(500, 30), generate_text(500, 30)]
    docs_df = make_documents_df(
        spark,
        [*clean_texts, generate_text(501, 40_000) + " Grumphing!"],
        [0, 1, 2, None, None, 5],
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "predicted", "document", "lang"
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)

    assert filtered_df.columns == docs_df.columns
    assert [
        (row["text"], row["score"]) for row in collect_sorted_by_id(filtered_df)
    ] == [(text, "mine") for text in clean_texts]


def test_training_with_small_shards_uses_all_labelled_documents(spark):
    # The insults are made up for this test. No single shard contains all insults or all languages.
    insults = [f"{first}{second}xx" for first in "cfhjqwxy" for second in "cfhjqwxy"]
    texts = [
        generate_text(seed, 12) + f" {insults[seed // 2 % 64]}" * (seed % 2)
        for seed in range(3200)
    ]
    train_df = make_documents_df(spark, texts).withColumn(
        "lang", F.when(F.col("doc_id") % 100 == 0, F.hex("doc_id"))
    )
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(3200)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity(train_df, labels_df, max_rows=200)

    held_out_texts = [
        f"{generate_text(5000 + seed, 12)} {word}"
        for seed, word in enumerate([*insults, *[""] * 64])
    ]
    rows = collect_sorted_by_id(
        toxicity.score_toxicity(make_documents_df(spark, held_out_texts), model)
    )
    assert [row["predicted"] for row in rows] == [1] * 64 + [0] * 64
    assert len(model.languages.languages) == len(model.thresholds) == 32


def test_training_handles_edge_case_and_numeric_only_texts(spark):
    for texts in (EDGE_CASE_TEXTS[:-1], [str(number) for number in range(20)]):
        docs_df = make_documents_df(spark, texts).withColumn("lang", F.lit("xx"))
        labels_df = spark.createDataFrame(
            [(doc_id, doc_id % 2) for doc_id in range(len(texts))], LABELS_SCHEMA
        )
        rows = collect_sorted_by_id(
            toxicity.score_toxicity(
                docs_df, toxicity.fit_toxicity(docs_df, labels_df, max_rows=6)
            )
        )
        assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "lang", F.lit(None).cast("string")
    )
    rows = collect_sorted_by_id(
        toxicity.score_toxicity(
            docs_df,
            toxicity.fit_toxicity(
                docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
            ),
        )
    )
    assert [row["predicted"] for row in rows] == [0] * len(EDGE_CASE_TEXTS)


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=600)
    words = rng.integers(2, 12, size=(600, 8))
    words[:, 3], words[:, 4] = labels, 1 - labels
    texts = RaggedArray.of_lengths(words.ravel(), np.full(600, 8))
    buckets = np.arange(12)[:, None]

    network = train(texts.take(np.arange(400)), buckets, labels[:400])

    assert np.mean((network.logits(texts, buckets) > 0)[400:] == labels[400:]) > 0.98


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    buckets = np.arange(20).reshape(10, 2)
    labels = np.array([1, 0, 1])
    network = TextCnn(buckets, CnnSettings(dimensions=3, filters_per_width=2), rng)
    network.embeddings[:20] = rng.normal(size=(20, 3))
    texts = RaggedArray.of_lengths(np.arange(10), np.array([4, 0, 6]))

    def estimate_gradient(parameter: np.ndarray, index: tuple) -> float:
        losses = []
        for delta in (0.002, -0.004):
            parameter[index] += delta
            losses.append(
                np.logaddexp(
                    0, (1 - 2 * labels) * network.logits(texts, buckets)
                ).mean()
            )
        parameter[index] += 0.002
        return (losses[0] - losses[1]) / 0.004

    (filter_gradients, _, weight_gradients, _), rows, row_gradients = network.gradients(
        texts.holding(buckets), labels
    )
    assert filter_gradients[1, 5, 2] == pytest.approx(
        estimate_gradient(network.filters, (1, 5, 2)), abs=1e-4
    )
    assert weight_gradients[3] == pytest.approx(
        estimate_gradient(network.weights, (3,)), abs=1e-4
    )
    for row in range(20):
        assert row_gradients[rows == row, 0].sum() == pytest.approx(
            estimate_gradient(network.embeddings, (row, 0)), abs=1e-4
        )


def test_threshold_calibration_fits_examples_and_falls_back_to_prior():
    labels = np.arange(400) % 2
    assert toxicity.calibrate_threshold(
        np.where(labels, -1.0, -5.0), labels, expected=0
    ) == pytest.approx(-3, abs=0.2)
    assert toxicity.calibrate_threshold(
        np.zeros(0), labels[:0], expected=0.7
    ) == pytest.approx(0.7)
