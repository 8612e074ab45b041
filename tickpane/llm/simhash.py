"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a range join on their bit counts.

Each fingerprint is embedded as a 32-dimensional point: the bit counts of its two-bit segments. Flipping one bit
changes one count by one, so the Manhattan distance between points is a lower bound on the Hamming distance between
fingerprints. Points within distance ``d`` differ on at most ``d`` axes, so they share a unit cell in at least one of
several grids that each ignore ``d`` bands of axes. Only points in the same cell are compared, first by the lower
bound and then by exact distance. Segments are only two bits long because the counts of longer segments cluster
around their mean, which would fill cells with unrelated documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpane.llm.batches import with_batch_columns, text_or_empty
from tickpane.llm.joins import skew_join
from tickpane.operators.components import connected_components
from tickpane.sources.scratch import materialise

BITS = 64
SEGMENTS = 32
HASH_SEED = 42
CELL_LIMIT = 16
LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555
EQUAL_COUNT_PROBABILITY = 3 / 8
_HASH_BATCH_SIZE = 1 << 15


def with_fingerprints(docs: DataFrame, shingle_length: int = 3) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash: a bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle is counted. A text
    with fewer than ``shingle_length`` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [
                [
                    _compute_fingerprint(text, shingle_length)
                    for text in texts.to_pylist()
                ]
            ]

    return with_batch_columns(
        docs, text_or_empty().cast("binary"), "fingerprint bigint", fingerprint_batches
    )


def find_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row; see :func:`link_fingerprints`."""
    fingerprints = with_fingerprints(docs, shingle_length).select(
        "doc_id", "fingerprint"
    )
    return link_fingerprints(materialise(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, breaking ties by the smallest text hash.

    Rows that share an id are evaluated independently, by their own text. Rows with a null id are always kept.
    """
    key_cols = ["doc_id", "text_hash"]
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    keyed_docs = docs_with_id.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.struct("*").alias("document"),
    )
    distinct_fingerprints = (
        with_fingerprints(keyed_docs, shingle_length)
        .groupBy("fingerprint")
        .agg(F.min(F.struct(*key_cols)).alias("first"))
    )
    nodes = materialise(
        distinct_fingerprints.select("fingerprint", "first.*"), "distinct-fingerprints"
    )
    root_nodes = nodes.withColumn("node", _node_key()).join(
        _find_component_roots(nodes, max_distance, CELL_LIMIT), "node", "anti"
    )
    deduplicated = (
        keyed_docs.drop("text")
        .join(root_nodes, key_cols, "semi")
        .dropDuplicates(key_cols)
        .select("document.*")
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_limit: int = CELL_LIMIT
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable via edges of Hamming distance at most ``max_distance``.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons. Cells with more than ``cell_limit``
    points are linked without a pairwise self-join; the limit does not affect the result. Sharing an id does not
    create an edge. A row with a null id creates no edges either: it gets the component of the other documents with
    its fingerprint, or null if there is none.
    """
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    nodes = materialise(distinct_fingerprints, "distinct-fingerprints")
    nodes_with_roots = nodes.withColumn("node", _node_key()).join(
        _find_component_roots(nodes, max_distance, cell_limit), "node", "left"
    )
    components = nodes_with_roots.select(
        "fingerprint",
        "copies",
        F.coalesce("root.doc_id", "doc_id").alias("component_id"),
    )
    labelled = skew_join(
        fingerprints,
        materialise(components, "fingerprint-components"),
        "fingerprint",
        "copies",
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def encode_segment_counts(fingerprint: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01, 11), so that Hamming distance measures Manhattan distance."""
    low_bits = fingerprint.bitwiseAND(LOW_BIT_OF_EACH_SEGMENT)
    high_bits = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(LOW_BIT_OF_EACH_SEGMENT)
    return low_bits.bitwiseOR(high_bits).bitwiseOR(
        F.shiftleft(low_bits.bitwiseAND(high_bits), 1)
    )


def choose_grids(n_points: int, max_distance: int) -> list[int]:
    """Return each grid's axes as a bit mask. Larger inputs get more and finer grids to keep random collisions rare."""

    def estimate_cost_per_point(n_bands: int) -> float:
        expected_collisions = n_points * EQUAL_COUNT_PROBABILITY ** (
            SEGMENTS * (1 - max_distance / n_bands)
        )
        return comb(n_bands, max_distance) * (1 + expected_collisions)

    n_bands = min(range(max_distance + 2, SEGMENTS + 1), key=estimate_cost_per_point)
    band_masks = [
        sum(0b11 << 2 * axis for axis in range(band, SEGMENTS, n_bands))
        for band in range(n_bands)
    ]
    return [
        sum(selected_masks)
        for selected_masks in combinations(band_masks, n_bands - max_distance)
    ]


def _compute_fingerprint(text: bytes, shingle_length: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_length, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _find_component_roots(
    nodes: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return ``node, root`` for each distinct fingerprint that is not the root of its component."""
    cells = _assign_grid_cells(
        nodes.filter(F.col("doc_id").isNotNull()),
        choose_grids(nodes.count(), max_distance),
    )
    cell_sizes = cells.groupBy("grid", "cell").count()
    skewed_cells = materialise(
        cell_sizes.filter(F.col("count") > cell_limit).drop("count"), "crowded-cells"
    )
    edges = _range_join(
        cells.join(skewed_cells, ["grid", "cell"], "anti"), max_distance
    ).union(
        _link_by_midpoints(
            cells.join(skewed_cells, ["grid", "cell"], "semi"), max_distance
        )
    )
    return connected_components(materialise(edges.distinct(), "fingerprint-links"))


def _node_key(prefix: str = "") -> Column:
    """Build a graph node key that sorts by id. It includes the fingerprint because different texts can share an id."""
    return F.struct(f"{prefix}doc_id", f"{prefix}fingerprint")


def _assign_grid_cells(nodes: DataFrame, grid_masks: list[int]) -> DataFrame:
    points = nodes.select(
        "doc_id",
        "fingerprint",
        encode_segment_counts(F.col("fingerprint")).alias("point"),
    )
    grid_points = points.select(
        "*", F.posexplode(_bit_masks(grid_masks)).alias("grid", "axes")
    )
    return grid_points.withColumn(
        "cell", F.col("point").bitwiseAND(F.col("axes"))
    ).drop("axes")


def _range_join(cells: DataFrame, max_distance: int) -> DataFrame:
    def is_within_distance(col_name: str) -> Column:
        return (
            F.bit_count(F.col(f"one.{col_name}").bitwiseXOR(F.col(f"other.{col_name}")))
            <= max_distance
        )

    pairs = cells.alias("one").join(cells.alias("other"), ["grid", "cell"])
    candidates = pairs.filter(
        (F.col("one.fingerprint") > F.col("other.fingerprint"))
        & is_within_distance("point")
    )
    edges = candidates.filter(is_within_distance("fingerprint"))
    return edges.select(
        _node_key("one.").alias("node"), _node_key("other.").alias("partner")
    )


def _link_by_midpoints(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same components as a pairwise join, with a row count linear in the number of points.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint: a bit pattern within half that
    distance of both (rounded down for one and up for the other). Each fingerprint is exploded into its candidate
    midpoints, and fingerprints that share a midpoint are linked to a single hub node.
    """
    inner_radius = max_distance // 2
    outer_radius = -(-max_distance // 2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(outer_radius + 1)
        for bits in combinations(range(BITS), n_flips)
    ]
    neighbours = (
        cells.select("doc_id", "fingerprint")
        .distinct()
        .withColumn("flip", F.explode(_bit_masks(flip_masks)))
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, _node_key())).over(
        midpoint_window
    )
    return neighbours.select(_node_key().alias("node"), hub.alias("partner")).filter(
        F.col("node") != F.col("partner")
    )


def _bit_masks(masks: list[int]) -> Column:
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.from_json(F.lit(str(signed_masks)), "array<bigint>")
