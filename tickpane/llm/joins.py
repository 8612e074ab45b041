"""Skew-resistant lookup joins that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.llm.batches import MEGABYTE

BROADCAST_BYTES = 32 * MEGABYTE
MAX_HOT_KEYS = 10_000
SALT_BUCKETS = 64


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Inner join with a lookup table that is unique on ``join_key`` and has each key's ``df`` count in ``count_col``.

    Hot keys, which account for more than ``1 / MAX_HOT_KEYS`` of all rows, are broadcast so their rows are never
    shuffled. By construction, there are fewer than ``MAX_HOT_KEYS`` of them.
    """
    hot_keys_df = F.broadcast(
        lookup_df.filter(
            F.col(count_col) * MAX_HOT_KEYS > lookup_df.agg(F.sum(count_col)).scalar()
        )
    )
    return df.join(hot_keys_df, join_key).unionByName(
        df.join(hot_keys_df, join_key, "anti").join(lookup_df, join_key)
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    lookup_bytes: int,
    salt_by: Column,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner join with a much smaller lookup table of known size.

    Lookup tables up to ``broadcast_bytes`` are broadcast. Larger ones are replicated across ``SALT_BUCKETS``
    salt buckets, and each row of ``df`` is assigned to a bucket by hashing ``salt_by``.
    """
    if lookup_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), join_key)
    salted_df = df.withColumn("lane", F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "lane"]).drop("lane")
