"""A convolutional network for text classification (Kim, 2014), in numpy.

Each word vector is the sum of several hashed embeddings: one for the whole word and one per prefix length, so
that inflected forms share what is learned about their stem. Filters of several widths are convolved over the
vectors, followed by k-max pooling of the two highest distinct responses, which distinguishes an isolated match
from multiple matches (Kalchbrenner et al., 2014). A linear layer maps the pooled features to a logit.

With max pooling, a single hash collision with a toxic word could misclassify a whole text. The hash space is
therefore much larger than the vocabulary, and only the embeddings with the largest norms are stored; the rest are zero.
"""

from __future__ import annotations

import math
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickpane.llm.batches import iter_balanced_slices
from tickpane.llm.hashing import hash_to_bucket, combine_hashes
from tickpane.llm.ragged import RaggedArray, concat_ranges

BUCKET_BITS = 31
STEM_LENGTHS = (3, 4, 5, 6, 7)
BUCKETS_PER_WORD = 1 + len(STEM_LENGTHS)
_WORD_BATCH_SIZE = 1 << 14
_MAX_EVIDENCE = 5


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. Training exceeds ``steps`` if needed to cover every example."""

    dimensions: int = 8
    stored_buckets: int = 1 << 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.3
    seed: int = 0


def compute_word_buckets(vocabulary: RaggedArray) -> np.ndarray:
    """Return the hash buckets of each word and its stems. A proper prefix hashes differently from a whole word."""
    starts = vocabulary.offsets[:-1]
    lengths = vocabulary.lengths()
    positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    sums = np.append(
        np.uint64(0),
        np.cumsum(combine_hashes(combine_hashes(positions, 1), vocabulary.values)),
    )
    prefix_lengths = [
        lengths,
        *(np.minimum(lengths, stem_length) for stem_length in STEM_LENGTHS),
    ]
    hashes = [
        combine_hashes(sums[starts + size] - sums[starts], 2 * i + (size < lengths))
        for i, size in enumerate(prefix_lengths)
    ]
    return np.column_stack(
        [hash_to_bucket(column, BUCKET_BITS).astype(np.int32) for column in hashes]
    )


class TextCnn:
    """CNN text classifier. Inputs are rows of word ids, plus the buckets from :func:`compute_word_buckets`."""

    def __init__(
        self, buckets: np.ndarray, settings: CnnSettings, rng: np.random.Generator
    ) -> None:
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.reach = int(widths.max())
        # All filters share one array. Weights beyond a filter's width are masked to 0.
        self.in_use = (np.arange(self.reach)[:, None] < widths)[:, :, None]
        shape = (self.reach, len(widths), settings.dimensions)
        self.buckets = pc.unique(buckets.ravel()).to_numpy()
        # The last row is the fallback for buckets that are not stored.
        self.embeddings = np.zeros(
            (len(self.buckets) + 1, settings.dimensions), np.float32
        )
        self.filters = (rng.normal(0, 0.2, shape) * self.in_use).astype(np.float32)
        self.filter_biases = np.zeros(2 * len(widths), np.float32)
        self.weights = np.full(2 * len(widths), 0.05, np.float32)
        self.bias = np.zeros(1, np.float32)

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters except the embeddings."""
        return [self.filters, self.filter_biases, self.weights, self.bias]

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's row index in ``embeddings``."""
        rows = pc.index_in(buckets.ravel(), pa.array(self.buckets)).fill_null(
            len(self.buckets)
        )
        return rows.to_numpy().reshape(buckets.shape)

    def prune(self, n_buckets: int) -> None:
        """Keep only the ``n_buckets`` embeddings with the largest norms."""
        top_rows = np.argsort(
            -np.linalg.norm(self.embeddings[:-1], axis=1), kind="stable"
        )[:n_buckets]
        self.buckets, self.embeddings = (
            self.buckets[top_rows],
            self.embeddings[np.append(top_rows, -1)],
        )

    def extended(self, buckets: np.ndarray) -> TextCnn:
        """Return a copy whose embedding table also includes ``buckets``."""
        copy = deepcopy(self)
        copy.buckets = pc.unique(np.append(self.buckets, buckets)).to_numpy()
        copy.embeddings = self.embeddings[np.append(self.rows_of(copy.buckets), -1)]
        return copy

    def changes_since(self, baseline: TextCnn) -> tuple[np.ndarray, np.ndarray]:
        """Return the changed buckets and their deltas from ``baseline``. Negative buckets encode dense parameters."""
        deltas = (
            self.embeddings[:-1] - baseline.embeddings[baseline.rows_of(self.buckets)]
        )
        is_changed = deltas.any(axis=1)
        pairs = zip(self.dense_parameters(), baseline.dense_parameters())
        dense_deltas = np.concatenate([(new - old).ravel() for new, old in pairs])
        buckets = np.append(
            np.arange(-len(dense_deltas), 0, dtype=np.int32), self.buckets[is_changed]
        )
        return buckets, np.vstack(
            [
                np.pad(dense_deltas[:, None], ((0, 0), (0, deltas.shape[1] - 1))),
                deltas[is_changed],
            ]
        )

    def changed(self, buckets: np.ndarray, deltas: np.ndarray) -> TextCnn:
        """Return a copy with the deltas from :meth:`changes_since` applied. Buckets may be in any order."""
        is_dense = buckets < 0
        copy = self.extended(buckets[~is_dense])
        copy.embeddings[copy.rows_of(buckets[~is_dense])] += deltas[~is_dense]
        dense_deltas = deltas[is_dense, 0][np.argsort(buckets[is_dense])]
        parameters = copy.dense_parameters()
        for parameter, delta in zip(
            parameters,
            np.split(dense_deltas, np.cumsum([param.size for param in parameters])),
        ):
            parameter += delta.reshape(parameter.shape)
        return copy

    def logits(self, texts: RaggedArray, buckets: np.ndarray) -> np.ndarray:
        """Return one logit per text. A text with no words has no activations, so its logit equals the bias."""
        vectors = self._vectors(self.rows_of(buckets))
        logits = np.empty(len(texts))
        for start, end in iter_balanced_slices(
            texts.lengths() + self.reach, _WORD_BATCH_SIZE
        ):
            batch = texts.take(np.arange(start, end))
            padded, _ = self._padded(batch.holding(vectors.take(batch.values, axis=0)))
            _, pooled = self._responses(padded)
            logits[start:end] = (
                self._activations(pooled, batch) @ self.weights + self.bias
            )
        return logits

    def gradients(
        self, texts: RaggedArray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss. ``texts`` holds the embedding row indices of each word.

        Returns the dense parameter gradients, the embedding row indices and the gradient for each of those rows.
        Only words in the windows selected by max pooling receive a gradient.
        """
        padded, positions = self._padded(texts.holding(self._vectors(texts.values)))
        responses, pooled = self._responses(padded)
        activations = self._activations(pooled, texts)
        logit_grads = (
            (sigmoid(activations @ self.weights + self.bias) - labels) / len(labels)
        ).astype(np.float32)
        pooled_grads = logit_grads[:, None] * self.weights * (activations > 0)

        bounds = pairwise(padded.offsets.tolist())
        max_positions = np.array(
            [start + responses[:, start:end].argmax(axis=1) for start, end in bounds]
        )
        window_positions = max_positions + np.arange(self.reach)[:, None, None]
        filter_grads = (
            sum(
                np.hsplit(
                    np.einsum(
                        "tf,ktfd->kfd", pooled_grads, padded.values[window_positions]
                    ),
                    2,
                )
            )
            * self.in_use
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]

        position_to_word = np.full(len(padded.values), -1)
        position_to_word[positions] = np.arange(len(positions))
        word_indices = position_to_word[window_positions]
        word_grads = np.einsum(
            "tf,kfd->ktfd", pooled_grads, np.hstack([self.filters] * 2)
        )[word_indices >= 0]
        rows = texts.values[word_indices[word_indices >= 0]]
        return dense_grads, rows.ravel(), np.repeat(word_grads, rows.shape[1], axis=0)

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _padded(self, vectors: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Zero-pad each text so that no filter spans two texts. Return the padded vectors and the word positions."""
        offsets = vectors.offsets + self.reach * np.arange(len(vectors) + 1)
        positions = concat_ranges(offsets[:-1] + self.reach, vectors.lengths())
        values = np.zeros(
            (offsets[-1] + self.reach, self.embeddings.shape[1]), np.float32
        )
        values[positions] = vectors.values
        return RaggedArray(values, offsets), positions

    def _responses(self, padded: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter responses stacked on a copy with each text's maxima zeroed, and the max pool of both."""
        n_positions = padded.offsets[-1]
        starts = padded.offsets[:-1]
        responses = np.zeros((len(self.weights), n_positions), np.float32)
        raw, masked = np.vsplit(responses, 2)
        for offset, filters in enumerate(self.filters):
            raw += filters @ padded.values[offset : offset + n_positions].T
        maxima = np.maximum.reduceat(raw, starts, axis=1)
        np.multiply(raw, raw < np.repeat(maxima, padded.lengths(), axis=1), out=masked)
        return (
            responses,
            np.vstack([maxima, np.maximum.reduceat(masked, starts, axis=1)]).T,
        )

    def _activations(self, pooled: np.ndarray, texts: RaggedArray) -> np.ndarray:
        return (
            np.maximum(pooled + self.filter_biases, 0) * (texts.lengths() > 0)[:, None]
        )


def initialize_network(
    buckets: np.ndarray,
    evidence: np.ndarray,
    n_texts: int,
    n_positive: int,
    settings: CnnSettings,
) -> TextCnn:
    """Initialize a network from distinct buckets and their :func:`compute_evidence` scores.

    Max pooling only propagates gradients to words that already have the highest responses. One embedding dimension
    is therefore initialized to each bucket's evidence for label 1, and the filters start with a positive weight on it.
    """
    network = TextCnn(buckets, settings, np.random.default_rng(settings.seed))
    network.bias[:] = np.log((n_positive + 0.5) / (n_texts - n_positive + 1))
    network.embeddings[:-1, 0] = evidence
    network.filters[0, :, 0] = np.abs(network.filters[0, :, 0]) + 0.2
    return network


def train(
    texts: RaggedArray,
    buckets: np.ndarray,
    labels: np.ndarray,
    settings: CnnSettings = CnnSettings(),
    initial_network: TextCnn | None = None,
    phase: int = 0,
    n_phases: int = 1,
) -> TextCnn:
    """Train a network using SGD for the embeddings and Adam for the dense parameters. Every text is used.

    In multi-phase training, resume from ``initial_network`` with this phase's share of the steps and learning rate decay.
    """
    if initial_network is None:
        unique_buckets, counts = count_buckets_by_label(texts, buckets, labels)
        evidence = compute_evidence(
            counts, counts.sum(axis=1), np.count_nonzero(counts[1])
        )
        initial_network = initialize_network(
            unique_buckets, evidence, len(labels), labels.sum(), settings
        )
    network = initial_network.extended(buckets)
    rng = np.random.default_rng(settings.seed + phase)
    # Skip the random draws already used to initialize the filters.
    rng.normal(size=network.filters.shape)
    word_rows = network.rows_of(buckets)
    batch_size = min(settings.batch_size, len(labels))
    sampled = rng.integers(
        len(labels), size=math.ceil(settings.steps / n_phases) * batch_size
    )
    order = np.append(
        sampled, rng.permutation(np.setdiff1d(np.arange(len(labels)), sampled))
    )
    n_steps = math.ceil(len(order) / batch_size)

    adam = _Adam(network.dense_parameters())
    for step in range(n_steps):
        batch_indices = order[step * batch_size : (step + 1) * batch_size]
        batch = texts.take(batch_indices)
        batch_rows = batch.holding(word_rows.take(batch.values, axis=0))
        dense_grads, rows, row_grads = network.gradients(
            batch_rows, labels[batch_indices]
        )
        decay = 1 - (phase + step / n_steps) / n_phases
        adam.step(dense_grads, decay * settings.learning_rate)
        np.subtract.at(
            network.embeddings,
            rows,
            np.float32(decay * settings.embedding_rate) * row_grads,
        )
    network.prune(settings.stored_buckets)
    return network


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def count_buckets_by_label(
    texts: RaggedArray, buckets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their counts per label. Each word is counted once per text."""
    n_words = len(buckets)
    text_ids, word_ids = np.divmod(
        pc.unique(texts.owners() * n_words + texts.values).to_numpy(), max(1, n_words)
    )
    word_counts = [
        np.bincount(word_ids[labels[text_ids] == label], minlength=n_words)
        for label in (0, 1)
    ]
    unique_buckets, inverse = np.unique(buckets.ravel(), return_inverse=True)
    return unique_buckets, np.array(
        [
            np.bincount(inverse, np.repeat(counts, buckets.shape[1]))
            for counts in word_counts
        ],
        float,
    )


def compute_evidence(
    counts: np.ndarray, totals: np.ndarray, n_positive_buckets: int
) -> np.ndarray:
    """Return each bucket's clipped log-likelihood ratio for label 1, weighted by the probability that it is not noise.

    ``totals`` holds each label's count over all buckets. Some of the many buckets seen in positive texts correlate
    with a label by chance, so the prior odds for each are about 1 to ``n_positive_buckets``.
    """
    priors = (totals[:, None] + 1) / (totals.sum() + 2)
    log_lifts = np.log((counts + priors) / (counts.sum(axis=0) + 1) / priors)
    confidence = sigmoid(
        (counts * log_lifts).sum(axis=0) - np.log1p(n_positive_buckets)
    )
    return np.clip(log_lifts[1] - log_lifts[0], 0, _MAX_EVIDENCE) * confidence


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default hyperparameters."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, mean, mean_square, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            parameter -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
