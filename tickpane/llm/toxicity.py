"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on all labelled documents, hash-partitioned into small shards. In each training phase, tasks
train copies of the network on their shards and Spark averages the parameter updates (McDonald et al., 2010). The
trained network then scores the full text of every document.

Labelled examples are imbalanced across languages, so logits are not comparable between them. Each language
therefore gets its own threshold, calibrated on held-out documents. The language is detected from the words of the
text, so a score depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickpane.llm.batches import MEGABYTE, with_batch_columns, text_or_empty
from tickpane.llm.language import LanguageModel, fit_language_model
from tickpane.llm.ragged import WordBatch
from tickpane.llm.scripts import unicode_alphabet
from tickpane.llm.text_cnn import (
    CnnSettings,
    TextCnn,
    count_buckets_by_label,
    compute_evidence,
    sigmoid,
    train,
    initialize_network,
    compute_word_buckets,
)
from tickpane.sources.scratch import materialise

CALIBRATION_FOLDS = 5
# Prior standard deviation, in logits, of a language's threshold around the global threshold.
THRESHOLD_SPREAD = 1.0
PHASES = 6
# Logit bins are finer than the threshold grid. Clipping is safe: logits beyond the limit affect a threshold equally.
_LOGIT_STEP, _LOGIT_LIMIT = 0.02, 30
_BLOOM_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with its language detector and per-language logit thresholds."""

    network: TextCnn
    languages: LanguageModel
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity probabilities, where 0.5 corresponds to the threshold for each text's language."""
        words = self.languages.alphabet.split(texts)
        logits = self.network.logits(words.ids, compute_word_buckets(words.vocabulary))
        return sigmoid(logits - self.thresholds[self.languages.majority(words)]) * (
            words.ids.lengths() > 0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 4 * MEGABYTE,
    settings: CnnSettings = CnnSettings(),
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``) and the ``text`` and ``lang`` of the matching documents.

    Labelled texts are deduplicated and split 80/20 between training and threshold calibration. The shard count is
    chosen to keep the average shard within ``max_rows`` texts and ``max_bytes`` bytes. Null ids and labels other
    than 0 and 1 are ignored; conflicting labels resolve to 1. If the examples contain only one class, the model
    always predicts that class. With no examples, it predicts 0.
    """
    shards = materialise(
        _build_training_shards(docs, labels, max_rows, max_bytes), "toxicity-examples"
    )
    language_model = fit_language_model(
        shards.select(F.explode("examples").alias("example")).select("example.*")
    )
    network = _fit_network(shards.where(~F.col("is_reserved")), settings)
    return ToxicityModel(
        network,
        language_model,
        _fit_thresholds(shards.where("is_reserved"), network, language_model),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``). Texts that are null or have no words score 0."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([model.scores(texts)] for texts in batches)

    scored = with_batch_columns(docs, text_or_empty(), "score double", score_batches)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving the input columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where(F.col("predicted") == 0).select("document.*")


def calibrate_threshold(
    logits: np.ndarray,
    labels: np.ndarray,
    expected: float,
    counts: np.ndarray | int = 1,
) -> float:
    """Estimate the logit at which both labels are equally likely. Small samples are shrunk towards ``expected``."""
    candidates = expected + THRESHOLD_SPREAD * np.linspace(-6, 6, 241)
    signs = np.where(labels == 1, 1, -1)
    losses = np.array(
        [
            (counts * np.logaddexp(0, signs * (candidate - logits))).sum()
            for candidate in candidates
        ]
    )
    costs = losses + ((candidates - expected) / THRESHOLD_SPREAD) ** 2 / 2
    return float(candidates[costs.argmin()])


def _build_training_shards(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return one row per shard: the holdout flag ``is_reserved``, ``shard`` and ``examples`` (``toxic, lang, text``)."""
    hashed_docs = docs.select(
        "doc_id", "lang", text_or_empty().alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .distinct()
    )
    labelled = hashed_docs.select(
        "doc_id", "text_hash", F.octet_length("text").alias("size")
    ).join(valid_labels, "doc_id")
    grouped_by_text = labelled.groupBy("text_hash", "size")
    deduplicated = grouped_by_text.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    deduplicated = materialise(deduplicated, "labelled-texts")

    is_holdout = F.pmod("text_hash", CALIBRATION_FOLDS) == 0
    n_shards = {False: 1, True: 1}
    for split, n_rows, n_bytes in (
        deduplicated.groupBy(is_holdout).agg(F.count("*"), F.sum("size")).collect()
    ):
        n_shards[split] = math.ceil(max(n_rows / max_rows, n_bytes / max_bytes))
    shard = F.pmod(
        F.xxhash64("text_hash"),
        F.when(is_holdout, n_shards[True]).otherwise(n_shards[False]),
    )
    partition_cols = {"is_reserved": is_holdout, "shard": shard}

    # Match texts to labels within each shard, so that the texts are shuffled only once.
    docs_and_labels = _prefilter_by_ids(hashed_docs, deduplicated).unionByName(
        deduplicated, allowMissingColumns=True
    )
    examples = (
        docs_and_labels.withColumns(partition_cols)
        .repartition(sum(n_shards.values()), *partition_cols)
        .groupBy(*partition_cols, "text_hash", "doc_id")
        .agg(
            F.max("toxic").alias("toxic"),
            F.min("lang").alias("lang"),
            F.first("text", True).alias("text"),
        )
        .where(F.isnotnull("toxic"))
    )
    sorted_examples = F.sort_array(
        F.collect_list(F.struct("text_hash", "toxic", "lang", "text"))
    )
    return examples.groupBy(*partition_cols).agg(sorted_examples.alias("examples"))


def _prefilter_by_ids(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``target_ids`` with a fixed-size Bloom filter to avoid a shuffle. May return false positives."""
    word_index = F.pmod(F.xxhash64("doc_id"), _BLOOM_FILTER_WORDS)
    bit_index = F.pmod(F.hash("doc_id"), 64)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = target_ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    candidates = docs.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    return candidates.where(F.bit_get("bits", bit_index) == 1).select(docs.columns)


def _map_shards(
    shards: DataFrame, func: Callable[[WordBatch, np.ndarray], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to the words and labels of each shard. It must return columns matching ``schema``."""
    alphabet = unicode_alphabet()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, labels in zip(*batch.columns):
                columns = func(alphabet.split(texts.values), labels.values.to_numpy())
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return shards.select("examples.text", "examples.toxic").mapInArrow(
        process_batches, schema
    )


def _fit_network(shards: DataFrame, settings: CnnSettings) -> TextCnn:
    """Train the network in phases, using each shard in exactly one phase."""
    labels = shards.select("shard", F.explode("examples.toxic").alias("toxic"))
    n_texts, n_toxic, last_shard = labels.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1), F.max("shard")
    ).first()
    if n_toxic in (0, n_texts):
        return initialize_network(
            np.zeros(0, np.int32), np.zeros(0), n_texts, n_toxic, settings
        )
    network = initialize_network(
        *_select_top_buckets(shards, settings.stored_buckets),
        n_texts,
        n_toxic,
        settings,
    )
    n_phases = min(PHASES, last_shard + 1)
    for phase in range(n_phases):
        network = _run_training_phase(
            network,
            shards.where(F.col("shard") % n_phases == phase),
            settings,
            phase,
            n_phases,
        )
    return network


def _select_top_buckets(shards: DataFrame, n_buckets: int) -> list[np.ndarray]:
    """Return the buckets with the strongest evidence for label 1 across all shards, and their evidence scores."""

    def count_buckets(words: WordBatch, labels: np.ndarray) -> list[np.ndarray]:
        unique_buckets, counts = count_buckets_by_label(
            words.ids, compute_word_buckets(words.vocabulary), labels
        )
        return [unique_buckets, *counts]

    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    bucket_counts = (
        _map_shards(shards, count_buckets, "bucket int, clean double, toxic double")
        .groupBy("bucket")
        .agg(*sums)
    )
    bucket_counts = materialise(bucket_counts, "bucket-uses")
    *totals, n_toxic_buckets = bucket_counts.agg(
        *sums, F.count_if(F.col("toxic") > 0)
    ).first()

    def score_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([batch["clean"].to_numpy(), batch["toxic"].to_numpy()])
            evidence = compute_evidence(counts, np.array(totals), n_toxic_buckets)
            yield pa.record_batch({"bucket": batch["bucket"], "evidence": evidence})

    scored = bucket_counts.mapInArrow(
        score_buckets, "bucket int, evidence double"
    ).where(F.col("evidence") > 0)
    top_buckets = scored.orderBy(F.desc("evidence"), "bucket").limit(n_buckets)
    return [column.to_numpy() for column in top_buckets.toArrow().columns]


def _run_training_phase(
    initial_network: TextCnn,
    shards: DataFrame,
    settings: CnnSettings,
    phase: int,
    n_phases: int,
) -> TextCnn:
    """Train on each shard and return a pruned copy of ``initial_network`` with the averaged deltas applied."""

    def train_shard(words: WordBatch, labels: np.ndarray) -> list[np.ndarray]:
        trained = train(
            words.ids,
            compute_word_buckets(words.vocabulary),
            labels,
            settings,
            initial_network,
            phase,
            n_phases,
        )
        buckets, deltas = trained.changes_since(initial_network)
        return [buckets, *deltas.T]

    delta_cols = [f"move_{axis}" for axis in range(settings.dimensions)]
    updates = _map_shards(
        shards,
        train_shard,
        ", ".join(["bucket int", *(f"{name} float" for name in delta_cols)]),
    )
    summed = updates.groupBy("bucket").agg(
        F.count("*"), *(F.sum(name).alias(name) for name in delta_cols)
    )
    n_dense = sum(param.size for param in initial_network.dense_parameters())
    squared_norm = sum(F.col(name) ** 2 for name in delta_cols)
    top_updates = summed.orderBy(
        F.col("bucket") >= 0, squared_norm.desc(), "bucket"
    ).limit(n_dense + settings.stored_buckets)
    buckets, n_shards, *deltas = (
        column.to_numpy() for column in top_updates.toArrow().columns
    )
    network = initial_network.changed(
        buckets, np.column_stack(deltas) / n_shards.max(initial=1)
    )
    network.prune(settings.stored_buckets)
    return network


def _fit_thresholds(
    shards: DataFrame, network: TextCnn, language_model: LanguageModel
) -> np.ndarray:
    """Calibrate each language's threshold from per-label logit histograms aggregated over all shards."""

    def score_shard(words: WordBatch, labels: np.ndarray) -> list[np.ndarray]:
        logits = network.logits(words.ids, compute_word_buckets(words.vocabulary)).clip(
            -_LOGIT_LIMIT, _LOGIT_LIMIT
        )
        return [
            language_model.majority(words),
            labels,
            np.rint(logits / _LOGIT_STEP) * _LOGIT_STEP,
        ]

    scored = _map_shards(shards, score_shard, "spoken bigint, toxic int, logit double")
    histogram = (
        scored.groupBy(scored.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in scored.columns])
    )
    language_ids, labels, logits, counts = (
        column.to_numpy() for column in histogram.columns
    )
    global_threshold = calibrate_threshold(logits, labels, 0.0, counts)
    language_masks = (
        language_ids == language_id
        for language_id in range(max(1, len(language_model.languages)))
    )
    return np.array(
        [
            calibrate_threshold(
                logits[mask], labels[mask], global_threshold, counts[mask]
            )
            for mask in language_masks
        ]
    )
