"""Ragged arrays backed by two flat numpy arrays, for vectorised processing of text batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group ``values`` into rows by ``row_indices``, preserving their order within each row."""
        return cls.of_lengths(
            values[np.argsort(row_indices, kind="stable")],
            np.bincount(row_indices, minlength=n_rows),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: np.dtype = np.uint8) -> RaggedArray:
        """View the bytes of an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value ``v`` with all values in row ``v`` of ``lookup``."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation``, returning 0 for empty rows."""
        non_empty_rows = np.flatnonzero(self.lengths())
        reduced = operation.reduceat(self.values, self.offsets[non_empty_rows])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty_rows] = reduced
        return result

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.of_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets in ``values`` of maximal runs of equal non-zero values. Runs never cross rows."""
        is_boundary = np.empty(len(self.values) + 1, bool)
        is_boundary[1:-1] = self.values[1:] != self.values[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(self.values[boundaries[:-1]])
        return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, dictionary-encoded so each distinct word is stored and processed once.

    ``ids`` holds each text's words as indices into ``vocabulary``, and ``starts`` each word's offset in its text.
    """

    vocabulary: RaggedArray
    ids: RaggedArray
    starts: np.ndarray

    @classmethod
    def split(cls, texts: RaggedArray, char_classes: np.ndarray) -> WordBatch:
        """Split texts into words, defined as runs of one character class. Class 0 marks delimiters."""
        starts, ends = texts.holding(char_classes).runs()
        vocabulary, ids = RaggedArray.of_lengths(
            texts.values[char_classes.astype(bool, copy=False)], ends - starts
        ).distinct()
        ids_by_text = RaggedArray(ids, np.searchsorted(starts, texts.offsets))
        return cls(
            vocabulary,
            ids_by_text,
            starts - np.repeat(texts.offsets[:-1], ids_by_text.lengths()),
        )

    def in_texts(self, vocab_values: np.ndarray) -> RaggedArray:
        """Look up each text's words in ``vocab_values``, which has one entry per vocabulary word."""
        return self.ids.holding(vocab_values.take(self.ids.values, axis=0))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def is_non_whitespace(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (utf8 != ord(" ")) & ((utf8 < ord("\t")) | (utf8 > ord("\r")))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode integers or fixed-width byte strings as dense zero-based codes. Equal keys share a code."""
    if keys.dtype.kind == "S":
        buffer = pa.py_buffer(np.ascontiguousarray(keys).view(np.uint8))
        column = pa.Array.from_buffers(
            pa.binary(keys.itemsize), len(keys), [None, buffer]
        )
    else:
        column = pa.array(keys)
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)
