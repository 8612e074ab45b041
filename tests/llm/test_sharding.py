"""Tests that shards are balanced and complete, and that rebalancing moves little data."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import queries, sharding


def sum_shard_sizes(rows: list[dict]) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["shard"]] += row["size"]
    return totals


def test_shards_are_balanced_and_numbered_contiguously(spark, corpus):
    docs = read_corpus_rows(corpus)
    rows = collect_sorted_by_id(queries.balanced_shards(spark, corpus))
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc, row in zip(docs, rows, strict=True):
        text = doc["text"].encode()
        assert (row["doc_id"], row["size"], row["text_crc32"]) == (
            doc["doc_id"],
            len(text) + 8,
            zlib.crc32(text),
        )
        positions_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[text].add(row["shard"])
    assert sorted(positions_by_shard) == list(range(24))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert max(sum_shard_sizes(rows).values()) < 1.01 * min(
        sum_shard_sizes(rows).values()
    )


def test_rebalance_moves_only_required_slots_and_retains_old_versions(spark, tmp_path):
    sized_df = sharding.with_sizes(
        make_documents_df(
            spark, [generate_text(seed, 5 + seed % 40) for seed in range(2000)]
        )
    )
    initial_map, expanded_map, reduced_map = (
        sharding.rebalance(sized_df, str(tmp_path), n_shards) for n_shards in (4, 5, 3)
    )

    assert {
        new
        for old, new in zip(initial_map.shard_of_slot, expanded_map.shard_of_slot)
        if old != new
    } == {4}
    assert all(
        old == new
        for old, new in zip(expanded_map.shard_of_slot, reduced_map.shard_of_slot)
        if old < 3
    )
    for slot_map in (expanded_map, reduced_map):
        sizes = sum_shard_sizes(
            collect_sorted_by_id(sharding.assign_shards(sized_df, slot_map))
        )
        assert len(sizes) == slot_map.n_shards and max(sizes.values()) < 1.02 * min(
            sizes.values()
        )
    assert sharding.read_slot_map(spark, str(tmp_path), version=1) == initial_map
    assert sharding.read_slot_map(spark, str(tmp_path)) == reduced_map


def test_splits_oversized_group_across_shards_and_assigns_edge_case_rows(
    spark, tmp_path
):
    texts = (
        ["the same text"] * 600
        + [generate_text(seed, 2) for seed in range(300)]
        + [None, "", "twice", "twice", "no id"]
    )
    docs = make_documents_df(spark, texts, [*range(902), 902, 902, None])
    sized_df = sharding.with_sizes(
        with_conflicting_columns(docs, "size", "shard", "lane", "position", "record")
    )
    slot_map = sharding.rebalance(sized_df, str(tmp_path / "map"), n_shards=6)

    sharded_df = sharding.with_positions(
        sharding.assign_shards(sized_df, slot_map), slot_map
    )
    sharding.write_shards(sharded_df, str(tmp_path / "out"))

    rows = collect_sorted_by_id(spark.read.parquet(str(tmp_path / "out")))
    assert [row["text"] for row in rows] == texts and rows[900]["size"] == 8
    assert len({(row["shard"], row["position"]) for row in rows}) == len(texts)
    assert max(sum_shard_sizes(rows).values()) < 1.02 * min(
        sum_shard_sizes(rows).values()
    )
    assert {row["lane"] for row in rows} == {"mine"}


def test_rejects_more_shards_than_slots(spark, tmp_path):
    with pytest.raises(ValueError, match="number of shards"):
        sharding.rebalance(
            sharding.with_sizes(make_documents_df(spark, ["a"])),
            str(tmp_path),
            n_shards=9,
            n_slots=8,
        )
