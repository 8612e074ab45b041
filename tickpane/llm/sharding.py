"""Balance shards by byte size using a fixed number of virtual slots and a versioned slot-to-shard map.

Each record is hashed to a fixed slot, and a small map assigns slots to shards. Rebalancing or adding
shards updates a few map entries and moves only the records in those slots.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpane.llm.versions import VersionStore

RECORD_OVERHEAD = 8
POSITION_BUCKETS = 16_384
UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``split_groups`` holds the keys of groups too large for one shard."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    split_groups: list[int]


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add the ``size`` and ``group_key`` columns required for sharding.

    The size is the text's UTF-8 byte length plus 8. Identical texts share a group key, and null is treated as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD
    return docs.withColumns({"size": size, "group_key": F.xxhash64(text)})


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read a version of the slot map (the latest by default), or return None if the directory has none."""
    content = VersionStore(spark, map_dir, "slot-map").read(version)
    return SlotMap(**content) if content else None


def rebalance(
    records: DataFrame,
    map_dir: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Publish and return the next version of the slot map in ``map_dir``, balanced by the byte sizes of ``records``.

    Slots move only if their shard was removed or shard sizes differ by more than ``tolerance`` times the mean shard
    size. A group stays in one slot unless it alone exceeds that size, in which case it is salted with ``doc_id`` from
    that version on. ``n_slots`` applies only to the first version.
    """
    spark = records.sparkSession
    previous_map = read_slot_map(spark, map_dir) or SlotMap(
        0, 0, [UNASSIGNED] * n_slots, []
    )
    n_slots = len(previous_map.shard_of_slot)
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"the number of shards must lie between 1 and {n_slots}")

    target_size = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    group_sizes = records.groupBy("group_key").agg(F.sum("size").alias("size"))
    oversized_keys = {
        row.group_key
        for row in group_sizes.filter(F.col("size") > target_size).collect()
    }
    split_groups = sorted(oversized_keys.union(previous_map.split_groups))

    slot_sizes = dict(
        records.groupBy(_compute_slot(n_slots, split_groups))
        .agg(F.sum("size"))
        .collect()
    )
    # Give empty slots a weight of one byte so they are also spread across shards and future records distribute evenly.
    weights = [slot_sizes.get(slot, 1) for slot in range(n_slots)]
    shards = _balance_shards(
        _place_unassigned_slots(previous_map.shard_of_slot, weights, n_shards),
        weights,
        n_shards,
        tolerance * target_size,
    )
    slot_map = SlotMap(previous_map.version + 1, n_shards, shards, split_groups)
    VersionStore(spark, map_dir, "slot-map").publish(slot_map.version, asdict(slot_map))
    return slot_map


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` without a shuffle. Duplicate rows and null ids are assigned normally."""
    slot = _compute_slot(len(slot_map.shard_of_slot), slot_map.split_groups)
    shards = F.from_json(F.lit(str(slot_map.shard_of_slot)), "array<int>")
    return records.withColumns({"virtual_slot": slot, "shard": shards[slot]})


def with_positions(sharded_records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``position``, a contiguous zero-based index within each shard, in a deterministic hash-based order.

    To avoid ranking a whole shard in one task, shards are split into buckets (at most ``POSITION_BUCKETS`` in total,
    but at least one per shard). Each bucket is offset by the row count of the preceding buckets in its shard.
    """
    bucket = F.pmod(
        F.xxhash64("doc_id", "group_key"),
        F.lit(max(1, POSITION_BUCKETS // slot_map.n_shards)),
    )
    bucketed = sharded_records.drop("position").select(
        F.struct("*").alias("record"), "shard", bucket.alias("lane")
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", (running_count - F.col("count")).alias("start"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("record.doc_id", "record.group_key")
    )
    ranked = bucketed.withColumn("rank", rank).join(
        F.broadcast(offsets), ["shard", "lane"]
    )
    return ranked.select(
        "record.*", (F.col("start") + F.col("rank") - 1).alias("position")
    )


def write_shards(sharded_records: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to ``path``, which must not exist. Large shards are split across tasks."""
    sharded_records.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _compute_slot(n_slots: int, split_groups: list[int]) -> Column:
    key = F.col("group_key")
    salted_key = F.when(key.isin(split_groups), F.xxhash64(key, "doc_id")).otherwise(
        key
    )
    return F.pmod(salted_key, F.lit(n_slots)).cast("int")


def _place_unassigned_slots(
    shard_of_slot: list[int], weights: list[int], n_shards: int
) -> list[int]:
    """Greedily place each unassigned slot, largest first, on the least-loaded shard."""
    shards = [shard if shard < n_shards else UNASSIGNED for shard in shard_of_slot]
    load_heap = sorted(
        (load, shard)
        for shard, load in enumerate(_compute_shard_loads(shards, weights, n_shards))
    )
    unassigned_slots = [
        slot for slot, shard in enumerate(shards) if shard == UNASSIGNED
    ]
    for slot in sorted(unassigned_slots, key=lambda slot: -weights[slot]):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], shards[slot]))
    return shards


def _balance_shards(
    shard_of_slot: list[int], weights: list[int], n_shards: int, max_gap: float
) -> list[int]:
    """Move slots from the most- to the least-loaded shard until the gap is within ``max_gap`` or cannot be narrowed."""
    shards = list(shard_of_slot)
    loads = _compute_shard_loads(shard_of_slot, weights, n_shards)
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    for slot, shard in enumerate(shards):
        insort(slots_by_shard[shard], (weights[slot], slot))
    while (gap := max(loads) - min(loads)) > max_gap:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        weight, slot = slots_by_shard[source].pop(
            max(0, bisect_left(slots_by_shard[source], (gap // 2 + 1,)) - 1)
        )
        if weight >= gap:
            break
        insort(slots_by_shard[target], (weight, slot))
        shards[slot] = target
        loads[source] -= weight
        loads[target] += weight
    return shards


def _compute_shard_loads(
    shard_of_slot: list[int], weights: list[int], n_shards: int
) -> list[int]:
    loads = [0] * n_shards
    for shard, weight in zip(shard_of_slot, weights):
        if shard != UNASSIGNED:
            loads[shard] += weight
    return loads
