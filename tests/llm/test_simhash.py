"""Tests for SimHash fingerprints and their connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import queries, simhash


def test_fingerprints_and_components_match_brute_force(spark, odd_corpus):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in read_corpus_rows(odd_corpus)
    }
    components = brute_force.find_components(fingerprints)
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": components[doc_id],
        }
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert (
        collect_sorted_by_id(queries.simhash_components(spark, odd_corpus)) == expected
    )


@pytest.mark.parametrize("max_distance, cell_limit", [(2, 1), (2, 16), (3, 4)])
def test_links_chains_and_dense_clusters_for_any_cell_limit(
    spark, max_distance, cell_limit
):
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1]
    for _ in range(30):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints += [fingerprints[5] ^ (rng.getrandbits(12) << 52) for _ in range(150)]
    rng.shuffle(fingerprints)
    table = pa.table(
        {
            "doc_id": range(len(fingerprints)),
            "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        }
    )

    components_df = simhash.link_fingerprints(
        spark.createDataFrame(table), max_distance, cell_limit
    )

    actual = {
        row["doc_id"]: row["component_id"]
        for row in collect_sorted_by_id(components_df)
    }
    assert actual == brute_force.find_components(
        dict(enumerate(fingerprints)), max_distance
    )


@pytest.mark.parametrize("n_points", [0, 10**6, 10**11])
def test_every_bit_pair_is_masked_out_by_some_grid(n_points):
    grids = simhash.choose_grids(n_points, max_distance=2)
    for bit_a, bit_b in combinations(range(64), 2):
        assert any(grid_mask & (1 << bit_a | 1 << bit_b) == 0 for grid_mask in grids)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 50)
    texts = [text, text, text.replace(" ", "\n"), generate_text(2, 50), None, "", text]
    docs = make_documents_df(spark, texts, [1, 1, 2, 3, 4, 5, None])
    docs = with_conflicting_columns(docs, "fingerprint", "component_id", "node")

    deduped_df = simhash.drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert [
        (row["doc_id"], row["fingerprint"]) for row in collect_sorted_by_id(deduped_df)
    ] == [(doc_id, "mine") for doc_id in (1, 3, 4, None)]


@pytest.mark.parametrize("cell_limit", [1, 16])
def test_duplicate_id_does_not_merge_components(spark, cell_limit):
    distant_hash = 0x0F0F0F0F0F0F0F00
    rows = [
        (1, 0),
        (5, 1),
        (5, distant_hash),
        (5, distant_hash | 0b11),
        (9, distant_hash | 0b1111),
    ]
    fingerprints_df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")

    components_df = simhash.link_fingerprints(fingerprints_df, cell_limit=cell_limit)

    assert sorted(components_df.collect()) == [
        (*row, component) for row, component in zip(rows, [1, 1, 5, 5, 5])
    ]


def test_deduplicates_rows_with_same_id_by_text(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    docs = make_documents_df(
        spark, [text_a, text_a, text_b, text_c, text_c, text_b], [1, 5, 5, 5, 5, 9]
    )

    deduped_df = simhash.drop_near_duplicates(docs).select("doc_id", "text")

    assert sorted(deduped_df.collect()) == sorted(
        [(1, text_a), (5, text_b), (5, text_c)]
    )
