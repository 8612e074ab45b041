"""Tests for one-shot and incremental suffix-array deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import compress

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import queries
from tickpane.llm.suffix_arrays import SuffixSampling
from tickpane.llm.suffix_dedup import TEXT_PER_BUCKET, SuffixIndex, remove_repeats


def spans_of(mask: bytearray) -> list[dict]:
    return [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer(b"\1+", mask)
    ]


def generate_overlapping_texts(seed: int, n_docs: int) -> list[str]:
    """Generate texts by concatenating overlapping slices of shared passages, periodic strings and random words."""
    rng = random.Random(seed)
    sources = [
        generate_text(0, 60),
        generate_text(1, 60),
        "a" * 200,
        "ab\0" * 80,
        "\0" * 200,
    ]

    def sample_substring() -> str:
        source = rng.choice([*sources, generate_text(rng.getrandbits(30), 60)])
        start = rng.randrange(100)
        return source[start : start + rng.randint(1, 110)]

    return [
        "".join(sample_substring() for _ in range(rng.randrange(7)))
        for _ in range(n_docs)
    ]


def test_removed_bytes_match_brute_force(spark, odd_corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_corpus_rows(odd_corpus)]
    rows = collect_sorted_by_id(queries.repeated_passages(spark, odd_corpus))
    for (doc_id, text), mask, row in zip(
        docs, brute_force.compute_duplicate_byte_masks(docs), rows, strict=True
    ):
        retained_bytes = bytes(
            compress((text or "").encode(), (not is_duplicate for is_duplicate in mask))
        )
        assert row == {
            "doc_id": doc_id,
            "n_bytes": len(mask),
            "n_removed": sum(mask),
            "n_spans": len(spans_of(mask)),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }


@pytest.mark.parametrize(
    "sampling, fan_out",
    [
        (SuffixSampling(50), 2),
        (SuffixSampling(50, crowd=3), 8),
        (SuffixSampling(11, crowd=40), 8),
    ],
)
def test_index_merges_levels_geometrically_without_losing_matches(
    spark, tmp_path, sampling, fan_out
):
    texts = [
        text.ljust(400, ".") for text in generate_overlapping_texts(sampling.crowd, 200)
    ]
    doc_ids = random.Random(0).sample(range(-100, 100), 200)
    level_counts = []
    for start in range(0, 200, 50):
        index = SuffixIndex(
            spark,
            str(tmp_path),
            7 * TEXT_PER_BUCKET,
            sampling,
            block_bytes=3000,
            fan_out=fan_out,
        )
        index.add(
            make_documents_df(
                spark, texts[start : start + 50], doc_ids[start : start + 50]
            )
        )
        level_counts.append(len(index.level_sizes))
    assert level_counts == [1, 1, 2, 1]

    expected = dict(
        zip(
            doc_ids,
            map(
                spans_of,
                brute_force.compute_duplicate_byte_masks(
                    list(zip(doc_ids, texts)), sampling.length
                ),
            ),
        )
    )
    for first_batch in (0, 3):
        actual = {
            row["doc_id"]: row["removed_spans"]
            for row in collect_sorted_by_id(index.without_repeats(first_batch))
        }
        assert actual == {
            doc_id: expected[doc_id] for doc_id in doc_ids[50 * first_batch :]
        }


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    text = generate_text(3, 40, "ba ko mi ra tu ne so li".split())
    docs = make_documents_df(
        spark,
        [
            text[:30],
            text[30:60],
            text[:60],
            text[:49],
            text[:50],
            text[:50] + text[10:60],
        ],
    )
    spans = [
        row["removed_spans"]
        for row in collect_sorted_by_id(
            remove_repeats(docs.orderBy("doc_id").coalesce(1), n_batches=1)
        )
    ]
    assert spans == [
        [],
        [],
        [],
        [],
        [{"start": 0, "end": 50}],
        [{"start": 0, "end": 100}],
    ]


def test_handles_edge_case_rows_and_multibyte_character_boundaries(spark):
    text = generate_text(4, 20)
    docs = make_documents_df(
        spark, [f"é{text}é", f"é{text}é", f"xĩ{text}èx", None, text], [1, 1, 2, 3, None]
    )

    rows = collect_sorted_by_id(
        remove_repeats(
            with_conflicting_columns(docs, "key", "kept", "documents"),
            whole_characters=True,
        )
    )

    assert [row["kept"] for row in rows] == [f"é{text}é".encode()] * 2 + [
        b"xx",
        None,
        b"",
    ]
    assert {(row["key"], row["documents"]) for row in rows} == {("mine", "mine")}
