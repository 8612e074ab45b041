"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of frequent words.

A few frequent words make up most of a corpus. Their token ids are computed once and compiled into a transducer
that each worker memory-maps. Other words fall back to exact BPE merging, so the ids never depend on the lexicon.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickpane.llm.batches import (
    MEGABYTE,
    with_batch_columns,
    split_by_bytes,
    text_or_empty,
)
from tickpane.llm.bpe_vocabulary import SPECIAL_TOKEN_MARKER, BpeVocabulary, Merges
from tickpane.llm.ragged import RaggedArray
from tickpane.llm.transducer import Transducer, compile_transducer
from tickpane.sources.files import FileSystem
from tickpane.sources.scratch import create_scratch_dir, materialise

MAX_LEXICON_WORD_LENGTH = 48
BATCH_BYTES = 6 * MEGABYTE

Encoder = Callable[[Iterator[pa.Array]], Iterator[RaggedArray]]


def count_words(docs_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return each ``word`` (as normalized bytes) and its ``count`` across all documents."""
    splitter = vocabulary.splitter

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            part for batch in batches for part in split_by_bytes(batch[0], BATCH_BYTES)
        ):
            text_chunks, chunk_words, words = splitter.split(texts)
            weights = np.repeat(np.bincount(text_chunks.values), chunk_words.lengths())
            counts = np.bincount(chunk_words.values, weights).astype(np.int64)
            yield pa.record_batch(
                {"word": words.to_binary().cast(pa.binary()), "count": counts}
            )

    partial_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        count_batch_words, "word binary, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs_df: DataFrame,
    vocabulary: BpeVocabulary,
    output_dir: str,
    max_words: int = 65_536,
) -> str:
    """Compile special tokens and up to ``max_words`` most frequent words into a new file, and return its path."""
    word = F.col("word")
    is_eligible = (F.length(word) <= MAX_LEXICON_WORD_LENGTH) & (
        F.substring(word, 1, 1) != F.lit(SPECIAL_TOKEN_MARKER)
    )
    counts_df = materialise(
        count_words(docs_df, vocabulary).filter(is_eligible & (F.col("count") > 1)),
        "word-counts",
    )
    words = (
        _select_most_frequent(counts_df, max_words)
        .select(word)
        .toArrow()[0]
        .to_pylist()
    )
    ids = vocabulary.merges.apply(RaggedArray.of_bytes(pa.array(words, pa.binary())))
    fst_bytes = compile_transducer(
        dict(zip(words, ids.to_lists().to_pylist())) | vocabulary.special_words
    )
    filename = f"lexicon-{uuid.uuid4().hex}.fst"
    FileSystem(docs_df.sparkSession, output_dir).publish(filename, fst_bytes)
    return f"{output_dir}/{filename}"


def encode(
    docs_df: DataFrame, vocabulary: BpeVocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Null or empty text produces an empty array.

    No BOS or EOS token is added, but special tokens that appear in the text are recognized. Rows are encoded
    independently. ``lexicon_path`` must point to a file built by :func:`build_lexicon` with the same vocabulary.
    If it is omitted, a lexicon is built from ``docs_df`` first.
    """
    encoder = _build_encoder(docs_df, vocabulary, lexicon_path)

    def compute(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([ids.to_lists()] for ids in encoder(batches))

    return with_batch_columns(
        docs_df, text_or_empty(), "ids array<int>", compute, BATCH_BYTES
    )


def decode(df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add a ``decoded`` column with the space-separated vocabulary tokens for ``ids``, including special tokens.

    Null and unknown ids are skipped. A null array decodes to an empty string.
    """
    tokens = vocabulary.tokens

    def compute(batches: Iterator[pa.Array]) -> Iterator[list]:
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield [
                _decode_ids(
                    RaggedArray.of_lengths(
                        id_lists.flatten().fill_null(-1).to_numpy(), lengths
                    ),
                    tokens,
                )
            ]

    return with_batch_columns(df, F.col("ids"), "decoded string", compute)


def round_trip(
    docs_df: DataFrame, vocabulary: BpeVocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, with digests for comparing runs.

    Adds ``ids``, ``n_tokens``, and SHA-256 digests of the ids (as little-endian int32) and of the decoded text.
    """
    encoder = _build_encoder(docs_df, vocabulary, lexicon_path)
    tokens = vocabulary.tokens

    def compute_digests(values: pa.Array) -> list[str]:
        return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]

    def compute(batches: Iterator[pa.Array]) -> Iterator[list]:
        for ids in encoder(batches):
            yield [
                ids.to_lists(),
                ids.lengths(),
                compute_digests(ids.to_binary()),
                compute_digests(_decode_ids(ids, tokens)),
            ]

    schema = "ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_batch_columns(docs_df, text_or_empty(), schema, compute, BATCH_BYTES)


def _select_most_frequent(counts_df: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` words by histogram cutoff. A top-k would collect that many from every partition."""
    min_count, n_words = math.inf, 0
    for count, n_tied in sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        n_words += n_tied
        if n_words <= max_words:
            min_count = count
    return counts_df.filter(F.col("count") >= min_count)


def _build_encoder(
    docs_df: DataFrame, vocabulary: BpeVocabulary, lexicon_path: str | None
) -> Encoder:
    """Distribute the lexicon to the executors and return a function that uses it to encode a task's batches."""
    spark = docs_df.sparkSession
    lexicon_path = lexicon_path or build_lexicon(
        docs_df, vocabulary, create_scratch_dir(spark, "lexicon")
    )
    spark.sparkContext.addFile(lexicon_path)
    filename = posixpath.basename(lexicon_path)
    splitter = vocabulary.splitter
    merges = vocabulary.merges

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[RaggedArray]:
        transducer = Transducer.open(SparkFiles.get(filename))
        for text_chunks, chunk_words, words in map(splitter.split, batches):
            yield text_chunks.expand(
                chunk_words.expand(_encode_words(words, transducer, merges))
            )

    return encode_batches


def _encode_words(
    words: RaggedArray, transducer: Transducer, merges: Merges
) -> RaggedArray:
    in_lexicon, lexicon_ids = transducer.look_up(words)
    missing_indices = np.flatnonzero(~in_lexicon)
    merged_ids = merges.apply(words.take(missing_indices))
    ids = np.concatenate((lexicon_ids.values, merged_ids.values), dtype="<i4")
    return RaggedArray.of_owners(
        ids,
        np.concatenate((lexicon_ids.owners(), missing_indices[merged_ids.owners()])),
        len(words),
    )


def _decode_ids(ids: RaggedArray, tokens: pa.Array) -> pa.Array:
    is_token = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)
    valid_mask = ids.holding(is_token[np.clip(ids.values, -1, len(tokens))])
    offsets = np.append(0, np.cumsum(valid_mask.reduce()))
    token_lists = pa.LargeListArray.from_arrays(
        offsets, tokens.take(ids.values[valid_mask.values])
    )
    return pc.binary_join(token_lists, pa.scalar(" ", tokens.type))
