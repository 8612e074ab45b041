"""A minimal acyclic finite-state transducer that maps words to id sequences (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc where it is common to all words using that arc. Words with the same suffix
often have the same remaining output, and equivalent states are merged, so both prefixes and suffixes are shared.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from tickpane.llm.ragged import RaggedArray

END_OF_WORD = 256
LABELS = 257
_CELL = np.dtype("<i8")

Entry = tuple[tuple[int, ...], tuple[int, ...]]


class Transducer:
    """Zero-copy reader for a compiled transducer. Layout: arc count, start state, then arc keys, targets and outputs."""

    def __init__(self, buffer: np.ndarray) -> None:
        n_arcs, self._start = buffer[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._outputs = RaggedArray(ids, offsets)

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a compiled transducer. Its pages are shared by all processes on the machine."""
        return cls(np.asarray(np.memmap(path, _CELL, "r")))

    @property
    def n_states(self) -> int:
        """The number of states. The start state has the highest id."""
        return self._start + 1

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up all words in one vectorized traversal. Return a match mask and each word's ids (empty if unknown)."""
        labels = np.insert(
            words.values.astype(np.int16), words.offsets[1:], END_OF_WORD
        )
        active = np.arange(len(words) if len(self._keys) else 0)
        positions = words.offsets[active] + active
        states = np.full(len(active), self._start)
        is_known = np.zeros(len(words), bool)
        word_chunks = [active[:0]]
        arc_chunks = [active[:0]]
        while len(active):
            lookup_keys = states * LABELS + labels[positions]
            arcs = np.searchsorted(self._keys[:-1], lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            is_end = labels[positions] == END_OF_WORD
            is_known[active[has_arc & is_end]] = True
            has_output = has_arc & (
                self._outputs.offsets[arcs + 1] > self._outputs.offsets[arcs]
            )
            word_chunks.append(active[has_output])
            arc_chunks.append(arcs[has_output])
            remaining = np.flatnonzero(has_arc & ~is_end)
            active = active[remaining]
            positions = positions[remaining] + 1
            states = self._targets[arcs[remaining]]
        word_indices = np.concatenate(word_chunks)
        arcs = np.concatenate(arc_chunks)
        is_accepted = is_known[word_indices]
        return is_known, RaggedArray.of_owners(
            arcs[is_accepted], word_indices[is_accepted], len(words)
        ).expand(self._outputs)


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly the words in ``lexicon`` to their ids."""
    states: dict[tuple, int] = {}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in branch])
                if len(branch) > 1
                else branch[0][1]
            )
            target = build_state(
                [] if label == END_OF_WORD else branch, depth + 1, len(output_prefix)
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, END_OF_WORD), tuple(ids)) for word, ids in lexicon.items()),
        0,
        0,
    )
    keys = [
        state * LABELS + label for arcs, state in states.items() for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = np.cumsum([0, *map(len, outputs)])
    return np.fromiter(
        chain((len(keys), start_state), keys, targets, offsets, *outputs), _CELL
    ).tobytes()
