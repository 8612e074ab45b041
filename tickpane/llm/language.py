"""Language identification for mixed-language texts.

A word's script determines its candidate languages, which are scored by character n-grams. Viterbi decoding
then finds the highest-scoring label sequence, with a penalty for each language switch. Consecutive words
with the same label form a span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.llm.batches import (
    MEGABYTE,
    with_batch_columns,
    split_by_bytes,
    text_or_empty,
)
from tickpane.llm.hashing import hash_to_bucket, combine_hashes
from tickpane.llm.ragged import RaggedArray, WordBatch, concat_ranges
from tickpane.llm.scripts import N_SCRIPTS, UnicodeTable, unicode_alphabet

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 17
NGRAM_BUCKETS = 1 << NGRAM_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
# Smoothing weight: the expected fraction of n-grams from other languages. Limits the influence of any one n-gram.
FOREIGN_SHARE = 0.001
_EXCLUDED_SCORE = np.float32(-1e6)

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket and language, and the candidate languages per script."""

    languages: list[str]
    gram_scores: np.ndarray
    candidates: np.ndarray
    alphabet: UnicodeTable

    def word_scores(self, vocabulary: RaggedArray) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its best candidate."""
        scores = np.zeros((len(vocabulary), len(self.languages)), np.float32)
        for buckets in _iter_ngram_buckets(vocabulary):
            scores += buckets.holding(
                self.gram_scores.take(buckets.values, axis=0)
            ).reduce()
        is_candidate = self.candidates[_get_word_scripts(vocabulary, self.alphabet)]
        # Each character ends one n-gram of each length, so average over the lengths to count it only once.
        scores = np.where(is_candidate, scores / MAX_NGRAM_LENGTH, -np.inf)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE)

    def majority(self, words: WordBatch) -> np.ndarray:
        """Return each text's language index by majority vote over its words."""
        if not self.languages:
            return np.zeros(len(words.ids), np.int64)
        word_labels = words.in_texts(self.word_scores(words.vocabulary).argmax(axis=1))
        return _sum_label_weights(word_labels, len(self.languages)).argmax(axis=1)


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model from the n-gram and script counts of documents with a non-null ``lang``.

    The model has a fixed size per language. Raises ``ValueError`` if there are over ``max_languages`` distinct labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    unicode_table = unicode_alphabet()

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(NGRAM_BUCKETS + N_SCRIPTS)
        )
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for texts in split_by_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), 4 * MEGABYTE
                ):
                    counts_by_lang[lang] += _count_features(
                        unicode_table.split(texts), unicode_table
                    )
        for lang, lang_counts in counts_by_lang.items():
            nonzero = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "cell": nonzero * len(languages) + languages.index(lang),
                    "count": lang_counts[nonzero],
                }
            )

    totals = (
        labelled.mapInArrow(count_partition_features, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((NGRAM_BUCKETS + N_SCRIPTS, len(languages)))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [NGRAM_BUCKETS])
    )

    background = (ngram_probs.sum(axis=1, keepdims=True) + 1 / NGRAM_BUCKETS) / (
        len(languages) + 1
    )
    ngram_scores = np.log(
        (1 - FOREIGN_SHARE) * ngram_probs + FOREIGN_SHARE * background
    )
    candidates = script_probs >= MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        languages, ngram_scores.astype(np.float32), candidates, unicode_table
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score`` columns, computed from the text alone.

    A span is ``[start, end)`` in code points, from its first word to its last. ``lang_pred`` is the language covering
    the most letters, with ties broken by name. ``score`` is its fraction of the letters times its probability for those
    words. For an unseen script, all languages are candidates. A null text, a text without letters,
    or a model without languages gives ``und``, score 0 and no spans.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            if model.languages:
                yield _identify_batch(
                    model.alphabet.split(texts), model, switch_penalty
                )
            else:
                yield [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]

    return with_batch_columns(
        docs,
        text_or_empty(),
        PREDICTION_SCHEMA,
        predict_batches,
        32 * MEGABYTE // max(8, len(model.languages)),
    )


def viterbi_decode(scores: RaggedArray, switch_penalty: float) -> np.ndarray:
    """Return the highest-scoring label sequence, after switch penalties, for each row of per-word score vectors.

    Words are stored in time-major order, longest text first, so each step is vectorised over all texts still active.
    """
    lengths = scores.lengths()
    n_active = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    step_starts = np.cumsum(n_active) - n_active
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_starts[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(rank, lengths)
    steps = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), n_active[1:].tolist())
    )

    trellis = np.empty(scores.values.shape[::-1], scores.values.dtype)
    trellis[:, packed_indices] = scores.values.T
    for prev, curr, count in steps:
        prev_scores = trellis[:, prev : prev + count]
        prev_scores -= prev_scores.max(axis=0)
        trellis[:, curr : curr + count] += np.maximum(prev_scores, -switch_penalty)

    labels = trellis.argmax(axis=0)
    columns = np.arange(len(packed_indices))
    can_stay = trellis >= -switch_penalty
    for prev, curr, count in reversed(steps):
        next_labels = labels[curr : curr + count]
        np.copyto(
            labels[prev : prev + count],
            next_labels,
            where=can_stay[next_labels, columns[prev : prev + count]],
        )
    return labels[packed_indices]


def _identify_batch(
    words: WordBatch, model: LanguageModel, switch_penalty: float
) -> list:
    vocabulary = words.vocabulary
    scores = words.in_texts(model.word_scores(vocabulary))
    labels = scores.holding(viterbi_decode(scores, switch_penalty))
    letters_per_word = words.in_texts(
        vocabulary.holding(model.alphabet.is_letter[vocabulary.values]).reduce()
    )
    letters_per_lang = _sum_label_weights(
        labels, len(model.languages), letters_per_word.values
    )
    predictions = letters_per_lang.argmax(axis=1)
    n_letters = letters_per_lang.sum(axis=1)

    scores.values[labels.values != np.repeat(predictions, labels.lengths())] = 0
    log_likelihoods = scores.reduce().astype(np.float64)
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[
        np.arange(len(likelihoods)), predictions
    ] / likelihoods.sum(axis=1)

    language_names = pa.array([*model.languages, UNDETERMINED])
    one_based_labels = labels.holding(
        (labels.values + 1) * np.repeat(n_letters > 0, labels.lengths())
    )
    return [
        language_names.take(np.where(n_letters > 0, predictions, len(model.languages))),
        confidence * letters_per_lang.max(axis=1) / np.maximum(n_letters, 1),
        _build_language_spans(words, one_based_labels, language_names),
    ]


def _build_language_spans(
    words: WordBatch, one_based_labels: RaggedArray, language_names: pa.Array
) -> pa.Array:
    run_starts, run_ends = one_based_labels.runs()
    last_word_lengths = words.vocabulary.lengths()[words.ids.values[run_ends - 1]]
    languages = language_names.take(one_based_labels.values[run_starts] - 1)
    fields = [
        words.starts[run_starts],
        words.starts[run_ends - 1] + last_word_lengths,
        languages,
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.LargeListArray.from_arrays(
        np.searchsorted(run_starts, words.ids.offsets), spans
    )


def _sum_label_weights(
    labels: RaggedArray, n_labels: int, weights: np.ndarray | None = None
) -> np.ndarray:
    flat_indices = labels.owners() * n_labels + labels.values
    return np.bincount(flat_indices, weights, len(labels) * n_labels).reshape(
        -1, n_labels
    )


def _count_features(words: WordBatch, unicode_table: UnicodeTable) -> np.ndarray:
    """Return the counts per n-gram bucket, concatenated with the word counts per script."""
    word_counts = np.bincount(words.ids.values)
    ngram_counts = sum(
        np.bincount(
            buckets.values, np.repeat(word_counts, buckets.lengths()), NGRAM_BUCKETS
        )
        for buckets in _iter_ngram_buckets(words.vocabulary)
    )
    return np.concatenate(
        (
            ngram_counts,
            np.bincount(
                _get_word_scripts(words.vocabulary, unicode_table),
                word_counts,
                N_SCRIPTS,
            ),
        )
    )


def _iter_ngram_buckets(vocabulary: RaggedArray) -> Iterator[RaggedArray]:
    """For each n, yield buckets of the n-grams ending at each character or end marker, truncated at the word start."""
    terminated = RaggedArray.of_lengths(
        np.insert(vocabulary.values, vocabulary.offsets[1:], 0),
        vocabulary.lengths() + 1,
    )
    hashes = np.zeros(len(terminated.values), np.uint64)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes, terminated.values)
        yield terminated.holding(hash_to_bucket(hashes, NGRAM_BITS))
        hashes = np.roll(hashes, 1)
        hashes[terminated.offsets[:-1]] = 1 << 32


def _get_word_scripts(
    vocabulary: RaggedArray, unicode_table: UnicodeTable
) -> np.ndarray:
    return unicode_table.script[vocabulary.values[vocabulary.offsets[:-1]]]
