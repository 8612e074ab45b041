"""Exact substring deduplication against earlier documents (Lee et al., 2022), using an incremental index.

The index organises suffix arrays into levels using the logarithmic method (Bentley and Saxe, 1980). The suffix array
of a new batch is merge-scanned against the existing levels and then merged with those of similar size. Level sizes
therefore grow geometrically: there are few levels, and a suffix is rewritten only a logarithmic number of times.

Documents are stored in *blocks*, and each level is partitioned into *buckets* by suffix prefix. A task holds one
block or one bucket at a time, and each block deduplicates its strings before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickpane.llm.batches import MEGABYTE, iter_balanced_slices
from tickpane.llm.hashing import hash_to_bucket, hash_strings
from tickpane.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRoute,
    pack_records,
    unpack_records,
)
from tickpane.llm.ragged import RaggedArray
from tickpane.llm.suffix_arrays import (
    MATCH_DTYPE,
    DUPLICATE_RUN_DTYPE,
    Block,
    SuffixSampling,
    merge_scan,
)
from tickpane.llm.versions import VersionStore
from tickpane.session import settings, get_shuffle_partitions
from tickpane.sources.files import FileSystem
from tickpane.sources.scratch import create_scratch_dir

BLOCK_BYTES = 6 * MEGABYTE
TEXT_PER_BUCKET = 8 * MEGABYTE
FAN_OUT = 512
# A level is merged into the new level if it is at most this many times the new level's size.
SIZE_TOLERANCE_FACTOR = 1.5

RESULT_SCHEMA = (
    "n_bytes bigint, removed_spans array<struct<start: int, end: int>>, kept binary"
)
_BLOCK_SCHEMA = "key bigint, documents binary"
_NEW = "new"
_MERGING = "merging"
_STANDING = "standing"
_SUFFIXES = "suffixes"
_MATCHES = "matches"
_SETTLED = "settled"
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BLOB_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    n_batches: int = 3,
    whole_characters: bool = False,
) -> DataFrame:
    """Index ``docs`` in ``n_batches`` id ranges and return the result of :meth:`SuffixIndex.without_repeats`."""
    spark = docs.sparkSession
    doc_id = F.col("doc_id")
    quantiles = F.percentile_approx(doc_id, [i / n_batches for i in range(n_batches)])
    n_bytes, lower_bounds = docs.agg(F.sum(F.octet_length("text")), quantiles).first()
    index = SuffixIndex(
        spark,
        create_scratch_dir(spark, "suffix-index"),
        n_bytes or 0,
        SuffixSampling(min_length),
    )
    bound_filters = [
        F.coalesce(doc_id >= bound, F.lit(True))
        for bound in sorted(set(lower_bounds or []))[1:]
    ]
    for current_filter, next_filter in pairwise(
        [F.lit(True), *bound_filters, F.lit(False)]
    ):
        index.add(docs.where(current_filter & ~next_filter))
    index.close()
    return index.without_repeats(whole_characters=whole_characters)


class SuffixIndex:
    """A persistent suffix index in ``folder``, created if it does not exist. Supports one writer at a time.

    ``expected_bytes``, the expected total size of the indexed text, determines the number of buckets; an existing
    index keeps its own bucket count and ``fan_out``. All state is written to the folder, so it survives executor
    loss, and a batch that fails partway leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expected_bytes: int,
        sampling: SuffixSampling = SuffixSampling(50),
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._block_bytes = block_bytes
        self._manifests = VersionStore(spark, folder, "manifest")
        self._made_here: set[str] = set()
        n_buckets = max(
            get_shuffle_partitions(spark), -(-expected_bytes // TEXT_PER_BUCKET)
        )
        config = {"length": sampling.length, "n_buckets": n_buckets, "fan_out": fan_out}
        self._manifest = self._manifests.read() or config | {
            "version": 0,
            "batches": [],
            "levels": [],
        }
        if self._manifest["length"] != sampling.length:
            raise ValueError(
                f"the index in {folder} finds matches of {self._manifest['length']} bytes"
            )
        self._passes = _IndexStages(
            sampling, self._manifest["n_buckets"], self._manifest["fan_out"]
        )

    @property
    def level_sizes(self) -> list[int]:
        """The size in bytes of the text in each level, oldest first."""
        return [level["size"] for level in self._manifest["levels"]]

    def add(self, docs: DataFrame) -> int:
        """Index a batch, record matches within it and against earlier batches, and return the batch number."""
        if self._manifest.get("closed"):
            raise ValueError(f"the index in {self._folder} is closed")
        batches = self._manifest["batches"]
        retained_levels = list(self._manifest["levels"])
        batch_name = f"batch-{len(batches)}-{uuid.uuid4().hex}"
        self._made_here.add(batch_name)
        self._write(
            _pack_blocks(docs, len(batches), self._block_bytes), f"{batch_name}/blocks"
        )
        level_size = (
            self._read(f"{_BLOCK_SCHEMA}, n_bytes bigint", [f"{batch_name}/blocks"])
            .agg(F.sum("n_bytes"))
            .first()[0]
            or 0
        )

        levels_to_merge = []
        while (
            retained_levels
            and retained_levels[-1]["size"] <= SIZE_TOLERANCE_FACTOR * level_size
        ):
            levels_to_merge.append(retained_levels.pop())
            level_size += levels_to_merge[-1]["size"]
        suffix_arrays = self._passes.suffix_arrays(self._blocks([batch_name]))
        for kind, levels in ((_MERGING, levels_to_merge), (_STANDING, retained_levels)):
            if levels:
                stored_arrays = self._parcels(
                    [level["name"] for level in levels], _SUFFIXES
                )
                suffix_arrays = suffix_arrays.unionByName(
                    stored_arrays.withColumn("kind", F.lit(kind))
                )
        self._write(
            self._passes.merge_scanned(suffix_arrays), f"{batch_name}/arrays", "kind"
        )

        levels = [*retained_levels, {"name": batch_name, "size": level_size}]
        self._commit(
            batches=[*batches, batch_name],
            levels=levels,
            schema=docs.schema.toNullable().jsonValue(),
        )
        self._release(levels_to_merge)
        return len(batches)

    def close(self) -> None:
        """Close the index to new batches and delete the suffix arrays written by this instance."""
        levels = self._manifest["levels"]
        self._commit(closed=True, levels=[])
        self._release(levels)

    def without_repeats(
        self, first_batch: int = 0, whole_characters: bool = False
    ) -> DataFrame:
        """Return documents from ``first_batch`` on, replacing ``text`` with ``n_bytes``, ``removed_spans`` and ``kept``.

        A byte is removed if it falls within a substring of the index's match length that also occurs in a document
        with a smaller ``doc_id``. Spans are the maximal removed ranges, as ``[start, end)`` UTF-8 byte offsets, and
        ``kept`` holds the remaining bytes. With ``whole_characters``, a character is removed if any of its bytes is,
        so the result is valid UTF-8.

        Null text counts as zero bytes and stays null. Rows that share an id are not deduplicated against each other,
        and null ids sort last. All batches must have the same columns.
        """
        batches = self._manifest["batches"]
        if first_batch >= len(batches):
            raise ValueError(f"the index in {self._folder} has no batch {first_batch}")
        matches = self._parcels(batches[first_batch:], _MATCHES)
        runs_path = f"verdicts-{uuid.uuid4().hex}"
        self._write(self._passes.extended(self._blocks(batches), matches), runs_path)
        schema = StructType.fromJson(self._manifest["schema"])
        duplicate_runs = self._read(PACKET_SCHEMA, [runs_path]).where(
            F.col("key") >= _first_block_key(first_batch)
        )
        return self._passes.trimmed(
            self._blocks(batches[first_batch:]),
            duplicate_runs,
            schema,
            whole_characters,
        )

    def _blocks(self, batches: Sequence[str]) -> DataFrame:
        return self._read(_BLOCK_SCHEMA, [f"{batch}/blocks" for batch in batches])

    def _parcels(self, batches: Sequence[str], kind: str) -> DataFrame:
        paths = [f"{batch}/arrays/kind={kind}" for batch in batches]
        for path in paths:
            FileSystem(self._spark, self._folder).ensure_folder(path)
        return self._read(PACKET_SCHEMA, paths).withColumn("kind", F.lit(kind))

    def _read(self, schema: str, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{path}" for path in paths)
        )

    def _write(self, df: DataFrame, path: str, *partition_by: str) -> None:
        with settings(self._spark, _SHUFFLE_CLEANUP_CONFIG):
            df.write.options(**_BLOB_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
                f"{self._folder}/{path}"
            )

    def _commit(self, **changes: object) -> None:
        manifest = self._manifest | changes | {"version": self._manifest["version"] + 1}
        self._manifests.publish(manifest["version"], manifest)
        self._manifest = manifest

    def _release(self, levels: Sequence[dict]) -> None:
        for batch_name in self._made_here.intersection(
            level["name"] for level in levels
        ):
            FileSystem(self._spark, self._folder).discard(
                f"{batch_name}/arrays/kind={_SUFFIXES}"
            )


@dataclass(frozen=True)
class _IndexStages:
    """The index's Spark stages. They alternate between grouping by block and by bucket, with similar group counts."""

    sampling: SuffixSampling
    n_buckets: int
    fan_out: int

    def suffix_arrays(self, blocks: DataFrame) -> DataFrame:
        """Build each block's suffix array and split it into packets keyed by bucket."""
        route = self._route(_NEW, self.sampling.suffix_type)

        def build_suffix_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for serialized_block in (
                batch[row:] for batch in batches for row in range(len(batch))
            ):
                suffixes = self.sampling.suffix_array(
                    _deserialize_block(serialized_block)[0]
                )
                yield from route.send(
                    suffixes, self._buckets(hash_strings(suffixes["head"]))
                ).to_batches()

        return route.delivered(blocks.mapInArrow(build_suffix_arrays, PACKET_SCHEMA))

    def merge_scanned(self, suffix_arrays: DataFrame) -> DataFrame:
        """Merge-scan each bucket, returning the new level's suffix array and the matches to route to their blocks."""
        route = self._route(_MATCHES, MATCH_DTYPE)

        def scan_bucket(packets: pa.Table) -> pa.Table:
            def has_kind(kind: str) -> np.ndarray:
                return np.repeat(
                    pc.equal(packets["kind"], kind).to_numpy(),
                    packets["n_records"].to_numpy(),
                )

            suffixes = unpack_records(packets, self.sampling.suffix_type)
            order, matches, block_keys = merge_scan(suffixes, has_kind(_NEW))
            new_level = pack_records(
                _SUFFIXES,
                suffixes.take(order[~has_kind(_STANDING)[order]]),
                packets["key"][0].as_py(),
            )
            return pa.concat_tables([new_level, route.send(matches, block_keys)])

        return suffix_arrays.groupBy("key").applyInArrow(scan_bucket, PACKET_SCHEMA)

    def extended(self, blocks: DataFrame, matches: DataFrame) -> DataFrame:
        """Extract and compare the text around matched suffixes, then route the duplicate runs back to their blocks."""
        context_route = self._route("contexts", self.sampling.context_type)
        duplicate_route = self._route("verdicts", DUPLICATE_RUN_DTYPE)

        def extract_contexts(serialized_block: pa.Table, packets: pa.Table) -> pa.Table:
            block, _ = _deserialize_block(serialized_block)
            contexts, partition_hashes, duplicate_runs = self.sampling.contexts(
                block, unpack_records(packets, MATCH_DTYPE)
            )
            context_packets = context_route.send(
                contexts, self._buckets(partition_hashes)
            )
            return pa.concat_tables(
                [context_packets, pack_records(_SETTLED, duplicate_runs, block.number)]
            )

        def compare_contexts(packets: pa.Table) -> pa.Table:
            if packets["kind"][0].as_py() == _SETTLED:
                return packets
            return duplicate_route.send(
                *self.sampling.compare(unpack_records(packets, context_route.dtype))
            )

        matches_by_block = (
            self._route(_MATCHES, MATCH_DTYPE).delivered(matches).groupBy("key")
        )
        extracted_packets = context_route.delivered(
            blocks.groupBy("key")
            .cogroup(matches_by_block)
            .applyInArrow(extract_contexts, PACKET_SCHEMA)
        )
        return duplicate_route.delivered(
            extracted_packets.groupBy("kind", "key").applyInArrow(
                compare_contexts, PACKET_SCHEMA
            )
        )

    def trimmed(
        self,
        blocks: DataFrame,
        duplicate_runs: DataFrame,
        schema: StructType,
        whole_characters: bool,
    ) -> DataFrame:
        """Remove the bytes covered by ``duplicate_runs`` from each document. ``schema`` is the input document schema."""
        added_schema = StructType.fromDDL(RESULT_SCHEMA)
        passthrough_fields = [
            field
            for field in schema
            if field.name.lower() not in ("text", *added_schema.names)
        ]
        output_schema = StructType([*passthrough_fields, *added_schema])
        arrow_schema = to_arrow_schema(output_schema)

        def remove_duplicate_spans(
            serialized_block: pa.Table, packets: pa.Table
        ) -> pa.Table:
            block, rows = _deserialize_block(serialized_block)
            texts = block.texts
            duplicate_mask = self.sampling.covered_bytes(
                len(texts.values), unpack_records(packets, DUPLICATE_RUN_DTYPE)
            )
            removal_mask = texts.holding(
                _align_to_char_boundaries(texts, duplicate_mask)
                if whole_characters
                else duplicate_mask
            )
            deduplicated_texts = RaggedArray.of_lengths(
                texts.values[~removal_mask.values],
                texts.lengths() - removal_mask.reduce(),
            ).to_binary()
            added_columns = [
                texts.lengths(),
                _mask_to_spans(removal_mask),
                pc.if_else(rows["text"].is_valid(), deduplicated_texts, None),
            ]
            passthrough_columns = [
                rows["others"].field(field.name) for field in passthrough_fields
            ]
            return pa.table(
                [*passthrough_columns, *added_columns], output_schema.names
            ).cast(arrow_schema)

        return (
            blocks.groupBy("key")
            .cogroup(duplicate_runs.groupBy("key"))
            .applyInArrow(remove_duplicate_spans, output_schema)
        )

    def _route(self, kind: str, dtype: np.dtype) -> ShuffleRoute:
        return ShuffleRoute(kind, dtype, self.n_buckets, self.fan_out)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hash_to_bucket(hashes, 40) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )


def _first_block_key(batch_number: int, partition_id: int = 0) -> int:
    """Return the first block key of a batch and source partition. Keys sort by batch, then by partition."""
    return batch_number << 44 | partition_id << 20


def _pack_blocks(docs: DataFrame, batch_number: int, block_bytes: int) -> DataFrame:
    """Pack whole rows into blocks, each serialized as a compressed Arrow IPC stream."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_keys = count(
            _first_block_key(batch_number, TaskContext.get().partitionId())
        )
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, end in iter_balanced_slices(text_sizes, block_bytes):
                documents = _serialize_rows(batch[start:end])
                n_bytes = text_sizes[start:end].sum()
                yield pa.record_batch(
                    {
                        "key": [next(block_keys)],
                        "documents": [documents],
                        "n_bytes": [n_bytes],
                    }
                )

    passthrough_struct = F.struct("*").dropFields("text").alias("others")
    projected_docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), passthrough_struct
    )
    return projected_docs.mapInArrow(
        split_into_blocks, f"{_BLOCK_SCHEMA}, n_bytes bigint"
    )


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        stream, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(rows)
    return stream.getvalue().to_pybytes()


def _deserialize_block(
    serialized_block: pa.Table | pa.RecordBatch,
) -> tuple[Block, pa.RecordBatch]:
    """Deserialize the first row, returning the block and its documents with all their columns."""
    rows = pa.ipc.open_stream(
        serialized_block["documents"][0].as_py()
    ).read_next_batch()
    doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return (
        Block(
            serialized_block["key"][0].as_py(),
            RaggedArray.of_bytes(rows["text"]),
            doc_ids,
        ),
        rows,
    )


def _align_to_char_boundaries(texts: RaggedArray, mask: np.ndarray) -> np.ndarray:
    is_continuation_byte = np.append(texts.values >> 6 == 0b10, False)
    is_continuation_byte[texts.offsets] = False
    continuation_indices = np.flatnonzero(is_continuation_byte)
    for _ in range(3):
        indices_to_mask = continuation_indices[
            mask[continuation_indices] | mask[continuation_indices - 1]
        ]
        mask[indices_to_mask] = mask[indices_to_mask - 1] = True
    return mask


def _mask_to_spans(mask: RaggedArray) -> pa.Array:
    starts, ends = mask.runs()
    offsets = np.searchsorted(starts, mask.offsets)
    doc_starts = np.repeat(mask.offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.LargeListArray.from_arrays(offsets, spans)
