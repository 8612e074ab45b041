"""Vectorized multiplicative hashing for NumPy arrays."""

from __future__ import annotations

import numpy as np

# 2 ** 64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_BYTES = 8


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix ``values`` into ``hashes`` and return the resulting 64-bit hashes."""
    product = (hashes + np.asarray(values).astype(np.uint64)) * MULTIPLIER
    return product ^ (product >> np.uint64(29))


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return ((hashes * MULTIPLIER) >> np.uint64(64 - bits)).view(np.int64)


def hash_strings(strings: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of fixed-width strings. The width must be at least eight bytes."""
    buffer = np.ascontiguousarray(strings).view(np.uint8)
    return combine_hashes(
        hash_slices(buffer, len(strings), strings.itemsize, strings.itemsize), 0
    )


def hash_slices(
    buffer: np.ndarray, n_slices: int, stride: int, width: int
) -> np.ndarray:
    """Hash ``width``-byte slices spaced ``stride`` bytes apart, without copying. Only the high bits are well mixed."""
    hashes = np.zeros(n_slices, np.uint64)
    for offset in (
        (*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES)
        if n_slices
        else ()
    ):
        hashes ^= np.ndarray(n_slices, "<u8", buffer, offset, (stride,))
        hashes *= MULTIPLIER
    return hashes
