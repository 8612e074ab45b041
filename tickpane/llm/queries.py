"""Predefined queries over a corpus directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``documents.parquet`` (``doc_id, text, lang, source, n_chars``), ``labels.parquet``
(``doc_id, toxic``) and ``benchmark.parquet`` (``item_id, text``). The queries report large outputs as digests;
call the operators directly to get the full texts and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.llm import (
    bpe,
    decontamination,
    language,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from tickpane.llm.bpe_vocabulary import BpeVocabulary
from tickpane.llm.text_statistics import with_text_statistics
from tickpane.llm.token_counts import count_tokens
from tickpane.sources.scratch import create_scratch_dir, materialise

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
N_SHARDS = 24
FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components = simhash.find_near_duplicates(
        read_table(spark, data_dir), shingle_length=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir),
        BpeVocabulary(tokenizer or get_default_tokenizer_path()),
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer or get_default_tokenizer_path()
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size. ``slot`` is its position within the shard."""
    checksum = F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32")
    records = sharding.with_sizes(read_table(spark, data_dir)).select(
        "doc_id", "size", "group_key", checksum
    )
    records = materialise(records, "shard-records")
    slot_map = sharding.rebalance(
        records, create_scratch_dir(spark, "slot-map"), N_SHARDS
    )
    return sharding.with_positions(
        sharding.assign_shards(records, slot_map), slot_map
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans, using a model trained without the holdout set."""
    docs = read_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality. Very short or repetitive documents are always rejected."""
    doc_stats = materialise(
        with_text_statistics(read_table(spark, data_dir).select("doc_id", "text")).drop(
            "text"
        ),
        "text-statistics",
    )
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    return quality.score_quality(doc_stats, quality.fit_label_model(doc_stats)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "quality",
        "failed_rules",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 50+ bytes, with a digest of the remaining text."""
    deduplicated = suffix_dedup.remove_repeats(
        read_table(spark, data_dir).select("doc_id", "text"), min_length=50
    )
    retained_bytes = F.coalesce("kept", F.lit(b""))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length(retained_bytes)).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2(retained_bytes, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matched items."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        docs, benchmark, window_length=13, min_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
