"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the labels and
benchmark tables. All stages except the last preserve the schema of ``docs``. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.llm import bpe, decontamination, simhash, suffix_dedup, toxicity
from tickpane.llm.bpe_vocabulary import BpeVocabulary
from tickpane.llm.queries import get_default_tokenizer_path, is_held_out, read_table
from tickpane.session import filter_unset_configs
from tickpane.sources.scratch import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the training split and drop documents predicted toxic. Texts with no words are kept."""
    _limit_arrow_batches(spark)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Null texts and texts with no words form one cluster."""
    _limit_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_length=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, on character boundaries, and update ``n_chars``.

    Documents whose text is removed entirely are dropped. Those already null or empty pass through unchanged.
    """
    _limit_arrow_batches(spark)
    # Nest the other columns in a struct to avoid name collisions with the columns the operator adds.
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduped_df = suffix_dedup.remove_repeats(
        nested_df, min_length=50, whole_characters=True
    )
    text = F.col("kept").cast("string")
    has_removed_spans = F.size("removed_spans") > 0
    updated_columns = {
        "text": text,
        "n_chars": F.when(has_removed_spans, F.length(text)).otherwise(
            F.col("others.n_chars")
        ),
    }
    retained_df = deduped_df.filter(~has_removed_spans | (F.length("kept") > 0))
    return retained_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark matches. Texts with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, window_length=13, min_percent=5
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text. Null text yields no ids."""
    _limit_arrow_batches(spark)
    encoded_df = bpe.round_trip(docs, BpeVocabulary(get_default_tokenizer_path()))
    return encoded_df.select(
        "doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 12 MB unless already configured, since several copies of each batch are held off-heap."""
    for key, value in filter_unset_configs(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "12000000"}
    ).items():
        spark.conf.set(key, value)
