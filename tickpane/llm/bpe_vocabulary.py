"""Vocabulary, pre-tokenization and merge rules for a BPE tokenizer with end-of-word suffixes."""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from tickpane.llm.ragged import RaggedArray, WordBatch, is_non_whitespace

# Below this code point, NFC is a no-op and all Unicode versions agree on case and character classes.
FIRST_UNSAFE_CHARACTER = "İ"
# This byte never appears in valid UTF-8, so a special token prefixed with it cannot collide with a regular word.
SPECIAL_TOKEN_MARKER = b"\xff"
_NO_MERGE = np.iinfo(np.int32).max


class BpeVocabulary:
    """A ``tokenizers`` definition that lowercases, drops whitespace, splits by regex and adds end-of-word suffixes."""

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends and without a decoder"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = config["model"]["vocab"] | special_tokens
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.large_string(),
        )
        self.special_words = {
            SPECIAL_TOKEN_MARKER + token.encode(): (token_id,)
            for token, token_id in special_tokens.items()
        }
        self.splitter = WordSplitter(
            tokenizers.Tokenizer.from_str(config_json),
            _get_split_pattern(config),
            list(special_tokens),
        )
        self.merges = Merges(config["model"])


class WordSplitter:
    """Normalizes and pre-tokenizes text into words. BPE merges never cross word boundaries."""

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, pattern: str, special_tokens: list[str]
    ) -> None:
        self._normalizer = tokenizer.normalizer
        self._split = tokenizer.pre_tokenizer[0]
        self._word = regex.compile(pattern)
        special_pattern = (
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = regex.compile(f"({special_pattern})")
        self._delicate = regex.compile(
            f"[{FIRST_UNSAFE_CHARACTER}-\U0010ffff]|{special_pattern}"
        )

    def split(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return the chunk ids of each text, the word ids of each chunk, and the bytes of each word.

        A chunk is a whitespace-delimited substring. Each distinct chunk and word is stored once.
        """
        utf8 = RaggedArray.of_bytes(texts)
        chunks = WordBatch.split(utf8, is_non_whitespace(utf8.values))
        chunk_strings = (
            chunks.vocabulary.to_binary()
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        chunk_words = list(map(self._words, chunk_strings))
        words, word_ids = RaggedArray.of_bytes(
            pa.array(chain.from_iterable(chunk_words), pa.large_binary())
        ).distinct()
        return (
            chunks.ids,
            RaggedArray.of_lengths(
                word_ids, np.fromiter(map(len, chunk_words), np.int64)
            ),
            words,
        )

    def _words(self, chunk: str) -> tuple[str | bytes, ...]:
        if not self._delicate.search(chunk):
            return tuple(self._word.findall(chunk.lower()))
        words: list[str | bytes] = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words.extend(
                    word
                    for word, _ in self._split.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                )
        return tuple(words)


class Merges:
    """Ranked BPE merge rules, vectorized over a batch of words."""

    def __init__(self, model: dict) -> None:
        token_to_id = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner_byte = np.array(
            [token_to_id[char] for char in _build_byte_alphabet()], np.int32
        )
        self._last_byte = np.array(
            [token_to_id[char + suffix] for char in _build_byte_alphabet()], np.int32
        )
        rules = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in model["merges"]
            ],
            np.int32,
        )
        left, right, self._results = rules.T
        if (np.diff(self._results) <= 0).any() or (
            np.maximum(left, right) >= self._results
        ).any():
            raise ValueError("every merge must make a new token out of earlier ones")
        pair_keys = _pack_pair_keys(left, right)
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._pairs = pair_keys[self._ranks]

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Encode non-empty words as token ids. Each pass merges all occurrences of each word's lowest-rank pair."""
        symbols, word_indices, last_indices = (
            self._inner_byte[words.values],
            words.owners(),
            words.offsets[1:] - 1,
        )
        symbols[last_indices] = self._last_byte[words.values[last_indices]]
        ranks, changed = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        final_symbols = [symbols[:0]]
        final_word_indices = [word_indices[:0]]
        while len(symbols):
            same_word = word_indices[:-1] == word_indices[1:]
            ranks[changed] = _NO_MERGE
            stale_indices = np.flatnonzero(changed[:-1] & same_word)
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )

            word_starts = np.flatnonzero(np.append(True, ~same_word))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ranks)),
            )
            is_active = min_ranks != _NO_MERGE
            final_symbols.append(symbols[~is_active])
            final_word_indices.append(word_indices[~is_active])

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._results[ranks[merge_indices]]
            changed[:] = False
            changed[merge_indices] = changed[merge_indices - 1] = True
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols, word_indices, ranks, changed = (
                array[active_indices]
                for array in (symbols, word_indices, ranks, changed)
            )
        return RaggedArray.of_owners(
            np.concatenate(final_symbols),
            np.concatenate(final_word_indices),
            len(words),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self._pairs[:-1], pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive indices (as in ``aaaa``), starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible Latin-1 characters map to themselves, other bytes to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _get_split_pattern(config: dict) -> str:
    return config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


def _is_supported(config: dict) -> bool:
    def get_step_types(component: str, steps_key: str) -> list[str]:
        return [step["type"] for step in (config[component] or {}).get(steps_key, [])]

    return (
        bool(config["model"].get("end_of_word_suffix"))
        and config["decoder"] is None
        and get_step_types("normalizer", "normalizers")
        == ["NFC", "Replace", "Lowercase"]
        and get_step_types("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
        and regex.findall(_get_split_pattern(config), "a b") == ["a", "b"]
    )
