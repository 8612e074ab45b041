"""The arithmetic of :mod:`tickpane.functions.moments` for use inside a task.

Moments are the columns of a float array with three rows: count, mean and ``m2``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np

FIELDS = ("n", "mean", "m2")


def _suppress_nan_warnings(
    function: Callable[..., np.ndarray],
) -> Callable[..., np.ndarray]:
    """Prices that are not finite are meant to give NaN, so numpy need not warn about it."""

    # np.errstate works as a decorator too, but cannot be pickled for the executors.
    @wraps(function)
    def without_warnings(*arrays: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            return function(*arrays)

    return without_warnings


@_suppress_nan_warnings
def single_prices(prices: np.ndarray) -> np.ndarray:
    """The moments of each price on its own; ``m2`` is NaN for a price that is not finite."""
    return np.array([np.ones(len(prices)), prices, prices - prices])


def find_run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """The positions at which runs of rows with equal keys begin."""
    changed = np.any([key[1:] != key[:-1] for key in sorted_keys], axis=0)
    return np.flatnonzero(np.concatenate([[True], changed]))


@_suppress_nan_warnings
def merge_runs(parts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Merge runs of neighbouring columns; ``firsts`` holds the position at which each run begins.

    A column of three zeros stands for no prices.
    """
    counts, means, m2s = parts
    lengths = np.diff(firsts, append=len(counts))
    n = np.add.reduceat(counts, firsts)
    base = np.maximum.reduceat(np.where(counts > 0, means, -np.inf), firsts)
    offsets = means - np.repeat(base, lengths)
    shift = np.add.reduceat(counts * offsets, firsts) / n
    # Differences of infinite means are NaN, but their plain sum is the right mean.
    mean = np.where(np.isfinite(shift), base + shift, np.add.reduceat(means, firsts))
    m2 = np.add.reduceat(
        m2s + counts * (offsets - np.repeat(shift, lengths)) ** 2, firsts
    )
    return np.where(n > 0, [n, mean, m2], 0.0)


@_suppress_nan_warnings
def merge_ranges(
    panes: np.ndarray, parts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The moments of the pane numbers ``[start, end)``, for many ranges at once.

    ``panes`` numbers the columns of ``parts`` in ascending order. Pass ``k`` holds the moments of
    every ``2**k`` neighbours and serves bit ``k`` of each range's size, so a range costs a
    logarithmic number of merges, empty panes cost nothing and nothing is ever subtracted. The result
    has the shape ``(3, *ranges)``, with a count of 0 for an empty range.
    """
    first, stop = np.broadcast_arrays(
        np.searchsorted(panes, starts), np.searchsorted(panes, ends)
    )
    cursor = first.flatten()
    sizes = (stop - first).ravel()
    totals = np.zeros((3, len(sizes)))
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        width = 1 << bit
        served = np.flatnonzero((sizes & width) != 0)
        grown = _merge_pairs(
            totals.take(served, axis=1), parts.take(cursor[served], axis=1)
        )
        for total, values in zip(totals, grown):
            total[served] = values
        cursor[served] += width
        parts = _merge_pairs(parts[:, :-width], parts[:, width:])
    return totals.reshape(3, *first.shape)


@_suppress_nan_warnings
def zscores_within(prices: np.ndarray, summaries: np.ndarray) -> np.ndarray:
    """Each price's z-score against its moments: 0 for one price or equal prices, and NaN spreads."""
    n, mean, m2 = summaries
    return np.where((n > 1) & (m2 != 0), (prices - mean) / np.sqrt(m2 / (n - 1)), 0.0)


def _merge_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays of moments column by column. Only ``left`` may hold empty ones."""
    totals = left + right
    gap = right[1] - left[1]
    shift = gap * (right[0] / totals[0])
    np.copyto(totals[1], left[1] + shift, where=np.isfinite(gap))
    totals[2] += gap * left[0] * shift
    return totals
