"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import xxhash


def simhash(text: str | None, shingle_length: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower_ascii(text))
    shingles = [
        words[i : i + shingle_length]
        for i in range(max(len(words) - shingle_length + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    components: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in components else [root_id]
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            neighbors = [
                doc_id
                for doc_id in fingerprints.keys() - components
                if (fingerprints[doc_id] ^ fingerprint).bit_count() <= max_distance
            ]
            components |= dict.fromkeys(neighbors, root_id)
            frontier += neighbors
    return components


def compute_duplicate_byte_masks(
    docs: list[tuple[int, str | None]], min_length: int = 50
) -> list[bytearray]:
    """Return one mask per document, with 1 for duplicate bytes to remove and 0 for bytes to keep."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen: dict[bytes, int] = {}
    for doc_id, text in sorted(encoded_docs):
        for offset in range(len(text) - min_length + 1):
            first_seen.setdefault(text[offset : offset + min_length], doc_id)
    masks = [bytearray(len(text)) for _, text in encoded_docs]
    for (doc_id, text), mask in zip(encoded_docs, masks):
        for offset in range(len(text) - min_length + 1):
            if first_seen[text[offset : offset + min_length]] < doc_id:
                mask[offset : offset + min_length] = b"\1" * min_length
    return masks


def find_benchmark_matches(
    texts: list[str | None], items: list[tuple], window_length: int = 13
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _alphanumeric_words(text)
        for i in range(max(len(words) - window_length + 1, bool(words))):
            item_ids_by_ngram[words[i : i + window_length]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(_alphanumeric_words, texts):
        matched_spans = [
            (i, i + n)
            for n in ngram_lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in item_ids_by_ngram
        ]
        matched_ids = {
            str(match_id)
            for start, end in matched_spans
            for match_id in item_ids_by_ngram[words[start:end]]
            if match_id is not None
        }
        results.append(
            (
                len(words),
                len({i for span in matched_spans for i in range(*span)}),
                sorted(matched_ids),
            )
        )
    return results


def _alphanumeric_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower_ascii(text)))


def _lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
