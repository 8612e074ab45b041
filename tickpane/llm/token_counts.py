"""Count tokens with the tokenizer's native library, without returning token ids to Spark.

Texts are split at *safe boundaries*: single spaces that follow a visible ASCII character. No token spans such a
boundary, so a text's token count is the sum over its segments. This avoids passing long texts to the tokenizer
and lets each task cache the counts of repeated segments.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from tickpane.llm.batches import (
    MEGABYTE,
    with_batch_columns,
    split_by_bytes,
    text_or_empty,
)
from tickpane.llm.ragged import RaggedArray, WordBatch

TokenCounter = Callable[[list[str]], list[int]]

ENCODE_BATCH_BYTES = 64 << 10
MAX_CACHE_BYTES = 6 * MEGABYTE
_PROBE_TEXT = "It's one of the 12 ways, in a (new) day. Of the é - and so on"
_UNKNOWN = -1


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for the full text. Both are 0 for null or empty text.

    ``tokenizer_path`` is a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``) on the driver.
    No BOS/EOS tokens, truncation or padding are applied, and each row is counted independently. Raises
    ``ValueError`` if the tokenizer produces tokens that span words.
    """
    is_sentencepiece = tokenizer_path.endswith(".model")
    definition = Path(tokenizer_path).read_bytes()
    build_counter = (
        _build_sentencepiece_counter if is_sentencepiece else _build_tokenizers_counter
    )
    # SentencePiece already prepends a space to every input.
    keep_space = not is_sentencepiece

    count = build_counter(definition)
    if _CachingTokenCounter(count, keep_space).totals(
        RaggedArray.of_bytes(pa.array([_PROBE_TEXT]))
    ).tolist() != count([_PROBE_TEXT]):
        raise ValueError(f"the tokens of {tokenizer_path} depend on neighbouring words")

    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[list]:
        # Each task gets one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = _CachingTokenCounter(build_counter(definition), keep_space)
        for texts in map(RaggedArray.of_bytes, batches):
            yield [texts.lengths(), counter.totals(texts)]

    return with_batch_columns(
        docs,
        text_or_empty(),
        "n_bytes bigint, n_tokens bigint",
        compute_counts,
        batch_bytes,
    )


class _CachingTokenCounter:
    """Counts tokens per segment, caching the results for the first ``MAX_CACHE_BYTES`` of segments."""

    def __init__(self, count: TokenCounter, keep_space: bool) -> None:
        self._count = count
        self._keeps_space = keep_space
        self._known: dict[str, int] = {}
        self._room = MAX_CACHE_BYTES

    def totals(self, texts: RaggedArray) -> np.ndarray:
        segments = self._cut(texts)
        distinct = segments.vocabulary.to_binary().cast(pa.large_string())
        counts = np.fromiter(
            map(self._known.get, _to_string_list(distinct), repeat(_UNKNOWN)), np.int64
        )
        uncached = np.flatnonzero(counts == _UNKNOWN)
        counts[uncached] = [
            count
            for batch in split_by_bytes(distinct.take(uncached), ENCODE_BATCH_BYTES)
            for count in self._learn(batch)
        ]
        return segments.in_texts(counts).reduce()

    def _cut(self, texts: RaggedArray) -> WordBatch:
        utf8 = texts.values
        is_boundary = np.zeros(len(utf8) + 1, bool)
        prev_byte = utf8[:-2]
        curr_byte = utf8[1:-1]
        next_byte = utf8[2:]
        is_boundary[1:-2] = (
            (prev_byte > ord(" "))
            & (prev_byte <= ord("~"))
            & (curr_byte == ord(" "))
            & (next_byte > ord(" "))
        )
        is_boundary[texts.offsets] = is_boundary[texts.offsets - 1] = False
        is_boundary = is_boundary[:-1]
        segment_labels = np.logical_xor.accumulate(is_boundary).view(np.uint8) + 1
        return WordBatch.split(
            texts, segment_labels if self._keeps_space else ~is_boundary
        )

    def _learn(self, batch: pa.Array) -> list[int]:
        segments = _to_string_list(batch)
        counts = self._count(segments)
        if self._room > 0:
            self._known.update(zip(segments, counts))
            self._room -= sum(map(len, segments))
        return counts


def _to_string_list(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def _build_tokenizers_counter(definition: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda segments: list(
        map(len, tokenizer.encode_batch_fast(segments, add_special_tokens=False))
    )


def _build_sentencepiece_counter(definition: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda segments: list(map(len, processor.encode(segments, num_threads=1)))
