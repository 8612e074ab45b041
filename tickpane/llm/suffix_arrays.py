"""Build sparse suffix arrays over blocks of text, merge-scan them for candidates, and extend those to exact matches.

A *window* is a substring of ``length`` bytes within one document. Each window selects one suffix that starts in it,
its *minimizer*: the suffix whose fixed-length prefix (the ``head`` field) has the smallest hash (Roberts et al.,
2004). Identical windows have minimizers with the same prefix at the same offset, so an array of only the minimizers,
sorted by prefix, still groups all occurrences of a window (Grabowski and Raniszewski, 2015). With 50-byte windows,
about one suffix in sixteen is sampled. Hashes are used only for sampling and partitioning; every match is verified
byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickpane.llm.batches import iter_balanced_slices
from tickpane.llm.hashing import WORD_BYTES, hash_to_bucket, hash_slices, hash_strings
from tickpane.llm.ragged import RaggedArray, factorize, concat_ranges

# A suffix whose prefix occurs more than once in the index, with the occurrence count.
MATCH_DTYPE = np.dtype([("position", "<i4"), ("copies", "<i8")])
# A run of consecutive windows that duplicate an earlier document, or inherit the status of identical windows at `like`.
DUPLICATE_RUN_DTYPE = np.dtype(
    [("start", "<i4"), ("n_windows", "<i4"), ("like", "<i4")]
)
CONFIRMED_DUPLICATE = -1

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOW_BATCH_SIZE = 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Block:
    """A group of whole documents, concatenated. Positions are byte offsets from the start of the block."""

    number: int
    texts: RaggedArray
    doc_ids: np.ndarray


@dataclass(frozen=True)
class SuffixSampling:
    """Suffix sampling and matching operations for a fixed window length.

    ``crowd`` is the skew threshold. If a prefix occurs more often than that, its windows are partitioned individually
    by content instead of together by prefix. This spreads hot keys across partitions without affecting the result.
    """

    length: int
    crowd: int = 2048

    def __post_init__(self) -> None:
        if self.length < WORD_BYTES:
            raise ValueError(f"matches must be at least {WORD_BYTES} bytes long")

    @property
    def head_length(self) -> int:
        """The length in bytes of the prefix used as the suffix sort key."""
        return max(WORD_BYTES, self.length * 2 // 5)

    @property
    def heads_per_window(self) -> int:
        """The number of prefixes in a window, which is also the maximum number of windows that share a minimizer."""
        return self.length - self.head_length + 1

    @property
    def suffix_type(self) -> np.dtype:
        """The dtype of a suffix array entry, which represents all ``copies`` suffixes in its block with its prefix."""
        return np.dtype(
            [
                ("head", f"S{self.head_length}"),
                ("block", "<i8"),
                ("position", "<i4"),
                ("copies", "<i4"),
            ]
        )

    @property
    def context_type(self) -> np.dtype:
        """The dtype of a context: the zero-padded bytes of ``n_windows`` consecutive windows, and their location."""
        text_field = ("text", f"S{self.length + self.heads_per_window - 1}")
        return np.dtype(
            [
                text_field,
                ("n_windows", "<i4"),
                ("doc_id", "<i8"),
                ("block", "<i8"),
                ("start", "<i4"),
            ]
        )

    def suffix_array(self, block: Block) -> np.ndarray:
        """Return the block's minimizers in lexicographic order, deduplicated by prefix."""
        _, _, positions = self._elections(block.texts)
        prefixes = _extract_substrings(block.texts.values, positions, self.head_length)
        order = np.argsort(prefixes, kind="stable")
        group_starts = _find_group_starts(prefixes[order])
        suffixes = np.empty(len(group_starts), self.suffix_type)
        suffixes["head"], suffixes["position"] = (
            prefixes[order[group_starts]],
            positions[order[group_starts]],
        )
        suffixes["block"], suffixes["copies"] = block.number, np.diff(
            group_starts, append=len(order)
        )
        return suffixes

    def contexts(
        self, block: Block, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts around the block's matched suffixes, their partition hashes, and duplicate runs.

        The hashes co-locate identical windows. Identical contexts are deduplicated, keeping the one in the earliest
        document; the duplicate runs account for the others.
        """
        text = block.texts.values
        starts, counts, positions = self._elections(block.texts)
        prefixes = _extract_substrings(
            text, np.concatenate((matches["position"], positions)), self.head_length
        )
        match_codes, minimizer_codes = np.split(factorize(prefixes), [len(matches)])
        prefix_counts = np.zeros(len(prefixes), np.int64)
        np.maximum.at(prefix_counts, match_codes, matches["copies"])
        matched_indices = np.flatnonzero(prefix_counts[minimizer_codes])

        full_contexts = self._cut(
            block, starts[matched_indices], counts[matched_indices]
        )
        is_canonical, context_runs = _deduplicate_contexts(full_contexts)
        is_skewed = prefix_counts[minimizer_codes[matched_indices]] > self.crowd
        unskewed_mask = is_canonical & ~is_skewed
        skewed_contexts = full_contexts[is_canonical & is_skewed]
        window_starts = concat_ranges(
            skewed_contexts["start"], skewed_contexts["n_windows"]
        )
        single_windows = self._cut(block, window_starts, np.ones_like(window_starts))
        is_canonical_window, window_runs = _deduplicate_contexts(single_windows)
        single_windows = single_windows[is_canonical_window]

        partition_hashes = (
            hash_strings(prefixes[len(matches) + matched_indices[unskewed_mask]]),
            hash_strings(single_windows["text"]),
        )
        contexts = np.concatenate((full_contexts[unskewed_mask], single_windows))
        return (
            contexts,
            np.concatenate(partition_hashes),
            np.concatenate((context_runs, window_runs)),
        )

    def compare(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return runs of windows that also occur in a document with a smaller id, and the block number of each run."""
        width = contexts.dtype["text"].itemsize
        counts = contexts["n_windows"]
        text = np.ascontiguousarray(contexts["text"]).view(np.uint8)
        window_starts = concat_ranges(np.arange(len(contexts)) * width, counts)
        doc_ids = np.repeat(contexts["doc_id"], counts)

        # Identical windows share their leading bytes, so bucket on those and compare in batches to bound memory use.
        bucket_ids = hash_to_bucket(
            hash_strings(_extract_substrings(text, window_starts, WORD_BYTES)), 8
        ).astype(np.uint8)
        by_bucket = RaggedArray.of_owners(
            np.arange(len(window_starts)), bucket_ids, 256
        )
        is_duplicate = np.zeros(len(window_starts), bool)
        for start, end in iter_balanced_slices(
            by_bucket.lengths(), _COMPARISON_BATCH_SIZE
        ):
            batch_indices = by_bucket.values[
                by_bucket.offsets[start] : by_bucket.offsets[end]
            ]
            group_ids = factorize(
                _extract_substrings(text, window_starts[batch_indices], self.length)
            )
            is_duplicate[batch_indices] = doc_ids[batch_indices] > _group_minimum(
                group_ids, doc_ids[batch_indices]
            )

        window_flags = RaggedArray.of_lengths(is_duplicate, counts)
        run_starts, run_ends = window_flags.runs()
        context_indices = (
            np.searchsorted(window_flags.offsets, run_starts, side="right") - 1
        )
        starts_in_block = (
            contexts["start"][context_indices]
            + run_starts
            - window_flags.offsets[context_indices]
        )
        return (
            _make_duplicate_runs(
                starts_in_block, run_ends - run_starts, CONFIRMED_DUPLICATE
            ),
            contexts["block"][context_indices],
        )

    def covered_bytes(self, n_bytes: int, runs: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes in a block that fall within a duplicate window."""
        is_duplicate = np.zeros(n_bytes, bool)
        confirmed_runs = runs[runs["like"] == CONFIRMED_DUPLICATE]
        dependent_runs = runs[runs["like"] != CONFIRMED_DUPLICATE]
        is_duplicate[
            concat_ranges(confirmed_runs["start"], confirmed_runs["n_windows"])
        ] = True
        # A context can reference another whose individual windows reference others, so resolve single windows first.
        for subset in (
            dependent_runs[dependent_runs["n_windows"] == 1],
            dependent_runs,
        ):
            is_duplicate[concat_ranges(subset["start"], subset["n_windows"])] = (
                is_duplicate[concat_ranges(subset["like"], subset["n_windows"])]
            )
        return _sliding_reduce(
            np.logical_or,
            np.concatenate((np.zeros(self.length - 1, bool), is_duplicate)),
            self.length,
        )

    def _elections(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, for each minimizer, the start of its first window, its window count, and its position."""
        text = texts.values
        one_based_positions = np.zeros(len(text), np.int32)
        for start in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = text[start : start + _WINDOW_BATCH_SIZE + self.length - 1]
            packed_keys = (
                hash_slices(
                    chunk, len(chunk) - self.head_length + 1, 1, self.head_length
                )
                & ~_LOW_32_BITS_MASK
            )
            packed_keys |= np.arange(
                start + 1, start + 1 + len(packed_keys), dtype=np.uint64
            )
            min_keys = _sliding_reduce(np.minimum, packed_keys, self.heads_per_window)
            one_based_positions[start : start + len(min_keys)] = (
                min_keys & _LOW_32_BITS_MASK
            )
        tail_lengths = np.minimum(texts.lengths(), self.length - 1)
        one_based_positions[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = 0
        starts, ends = texts.holding(one_based_positions).runs()
        return starts, ends - starts, one_based_positions[starts] - 1

    def _cut(self, block: Block, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        contexts = np.empty(len(starts), self.context_type)
        width = contexts.dtype["text"].itemsize
        texts = _extract_substrings(
            np.append(block.texts.values, np.zeros(width, np.uint8)), starts, width
        )
        texts.view(np.uint8).reshape(-1, width)[
            np.arange(width) >= (counts + self.length - 1)[:, None]
        ] = 0
        contexts["text"], contexts["n_windows"] = texts, counts
        contexts["block"], contexts["start"] = block.number, starts
        contexts["doc_id"] = block.doc_ids[
            np.searchsorted(block.texts.offsets, starts, side="right") - 1
        ]
        return contexts


def merge_scan(
    suffixes: np.ndarray, is_new: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge concatenated suffix arrays and scan the result for adjacent entries with the same prefix.

    Returns the merged sort order, a match for every suffix that shares its prefix with another where at least one
    of them is new, and the block number of each match.
    """
    prefixes = np.ascontiguousarray(suffixes["head"])
    # The stable sort detects presorted runs, so it only has to merge them.
    order = np.argsort(prefixes, kind="stable")
    groups = RaggedArray(
        order, np.append(_find_group_starts(prefixes[order]), len(order))
    )
    prefix_counts = groups.holding(suffixes["copies"][order]).reduce()
    matched_indices = np.flatnonzero(
        (prefix_counts > 1) & groups.holding(is_new[order]).reduce(np.logical_or)
    )
    matched_groups = groups.take(matched_indices)
    matches = np.empty(len(matched_groups.values), MATCH_DTYPE)
    matches["position"] = suffixes["position"][matched_groups.values]
    matches["copies"] = np.repeat(
        prefix_counts[matched_indices], matched_groups.lengths()
    )
    return order, matches, suffixes["block"][matched_groups.values]


def _deduplicate_contexts(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask selecting the canonical copy of each context in a block, and duplicate runs for the rest."""
    counts = contexts["n_windows"]
    starts = contexts["start"]
    group_ids = factorize(
        factorize(contexts["text"]) * (int(counts.max(initial=0)) + 1) + counts
    )
    is_later_doc = contexts["doc_id"] > _group_minimum(group_ids, contexts["doc_id"])
    canonical_starts = _group_minimum(
        group_ids, np.where(is_later_doc, np.iinfo(np.int32).max, starts)
    )
    is_copy = starts != canonical_starts
    return ~is_copy, _make_duplicate_runs(
        starts[is_copy],
        counts[is_copy],
        np.where(is_later_doc, CONFIRMED_DUPLICATE, canonical_starts)[is_copy],
    )


def _make_duplicate_runs(
    starts: np.ndarray, counts: np.ndarray, reference_starts: np.ndarray | int
) -> np.ndarray:
    runs = np.empty(len(starts), DUPLICATE_RUN_DTYPE)
    runs["start"], runs["n_windows"], runs["like"] = starts, counts, reference_starts
    return runs


def _extract_substrings(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    if not len(starts):
        return np.empty(0, f"S{length}")
    return np.ndarray(len(text) - length + 1, f"S{length}", text, 0, (1,))[starts]


def _sliding_reduce(operation: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply an idempotent reduction, such as minimum, over sliding windows of ``width`` values by doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = operation(values[:-step], values[step:])
        current_width += step
    return values


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(len(sorted_values), bool)
    is_group_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_group_start)


def _group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of its group."""
    minimums = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums[group_ids]
