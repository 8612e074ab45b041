"""Pack fixed-width records into packets: one compressed row per shuffle key.

A packed suffix record takes about a dozen bytes, compared with several times that as a separate Spark row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickpane.llm.batches import MEGABYTE, iter_balanced_slices
from tickpane.llm.hashing import hash_to_bucket, combine_hashes

PACKET_SCHEMA = "kind string, key bigint, n_records int, payload binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "key": pa.int64(),
        "n_records": pa.int32(),
        "payload": pa.binary(),
    }
)
_RELAY_BATCH_BYTES = 32 * MEGABYTE


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records of one kind to about ``n_keys`` destination keys.

    If every task wrote to every key, packets would shrink to single records as the data grows, so each send
    emits at most ``fan_out`` packets. With more keys than that, packets pass through intermediate shuffle stages,
    each of which merges packets from many tasks and repartitions them into ``fan_out`` times as many buckets.
    """

    kind: str
    dtype: np.dtype
    n_keys: int
    fan_out: int

    def send(self, records: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Pack records for the first shuffle stage. Runs inside a task."""
        if self.n_keys <= self.fan_out:
            return pack_records(self.kind, records, keys)
        keyed_records = np.empty(len(records), self._addressed_type)
        keyed_records[list(self.dtype.names)], keyed_records["key"] = records, keys
        return self._divided(keyed_records, self.fan_out)

    def delivered(self, packets: DataFrame) -> DataFrame:
        """Apply intermediate shuffles until packets have their final keys. Other kinds pass through unchanged."""
        n_buckets = self.fan_out
        while n_buckets < self.n_keys:
            n_buckets *= self.fan_out
            packets = self._relayed(packets, n_buckets)
        return packets

    @property
    def _addressed_type(self) -> np.dtype:
        return np.dtype([*self.dtype.descr, ("key", "<i8")])

    def _relayed(self, packets: DataFrame, n_buckets: int) -> DataFrame:
        def repack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pc.not_equal(batch["kind"], self.kind)).cast(
                    _PACKET_ARROW_SCHEMA
                )
                matching = batch.filter(pc.equal(batch["kind"], self.kind))
                for start, end in iter_balanced_slices(
                    matching["n_records"].to_numpy(),
                    _RELAY_BATCH_BYTES // self.dtype.itemsize,
                ):
                    yield from self._divided(
                        unpack_records(matching[start:end], self._addressed_type),
                        n_buckets,
                    ).to_batches()

        shuffled = (
            packets.select(_PACKET_ARROW_SCHEMA.names)
            .hint("rebalance", "key")
            .sortWithinPartitions("key")
        )
        return shuffled.mapInArrow(repack_batches, PACKET_SCHEMA)

    def _divided(self, keyed_records: np.ndarray, n_buckets: int) -> pa.Table:
        if n_buckets >= self.n_keys:
            return pack_records(
                self.kind,
                keyed_records[list(self.dtype.names)].astype(self.dtype),
                keyed_records["key"],
            )
        return pack_records(
            self.kind,
            keyed_records,
            hash_to_bucket(
                combine_hashes(keyed_records["key"].astype(np.uint64), 1), 40
            )
            % n_buckets,
        )


def pack_records(kind: str, records: np.ndarray, keys: np.ndarray | int) -> pa.Table:
    """Pack records into one compressed packet per distinct key, preserving their order within each key."""
    keys = np.broadcast_to(keys, len(records))
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    groups = np.split(records.take(order), starts)[1:]
    payloads = [
        pa.compress(b"".join(_iter_field_buffers(group)), "zstd", asbytes=True)
        for group in groups
    ]
    return pa.table(
        [[kind] * len(groups), unique_keys, list(map(len, groups)), payloads],
        _PACKET_ARROW_SCHEMA,
    )


def unpack_records(packets: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress packets and concatenate their records in packet order."""
    counts = packets["n_records"].to_pylist()
    records = np.empty(sum(counts), dtype)
    byte_views = np.split(
        records.view(np.uint8).reshape(-1, dtype.itemsize),
        np.cumsum(counts, dtype=np.int64),
    )
    for rows, payload in zip(byte_views, packets["payload"]):
        decompressed = np.frombuffer(
            pa.decompress(payload.as_buffer(), rows.size, "zstd"), np.uint8
        )
        for field, offset in dtype.fields.values():
            target = _shuffle_numeric_bytes(
                rows[:, offset : offset + field.itemsize], field
            )
            target[...] = decompressed[
                offset * len(rows) : (offset + field.itemsize) * len(rows)
            ].reshape(target.shape)
    return records


def _iter_field_buffers(records: np.ndarray) -> Iterator[bytes]:
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    for field, offset in records.dtype.fields.values():
        yield _shuffle_numeric_bytes(
            rows[:, offset : offset + field.itemsize], field
        ).tobytes()


def _shuffle_numeric_bytes(field_bytes: np.ndarray, field: np.dtype) -> np.ndarray:
    """Group a numeric field's bytes by significance to improve compression. Strings compress best unchanged."""
    return field_bytes if field.kind == "S" else field_bytes.T
