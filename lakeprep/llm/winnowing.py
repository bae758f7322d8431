"""Content-defined anchor selection, so that identical byte sequences get the same anchors.

This is the winnowing algorithm of Schleimer, Wilkerson and Aiken (2003): each sliding window selects
the start of its k-gram with the smallest hash, taking the leftmost on ties.
"""

from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Anchor positions in ascending order, with their k-gram hashes.

    Anchor ``i`` was selected by the windows that start in ``[first[i], stop[i])``.
    """

    position: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def select_anchors(data: bytes, gram_size: int, window_size: int) -> Anchors:
    """Select the minimum-hash k-gram in each sliding window of ``window_size`` bytes."""
    if len(data) < window_size:
        return Anchors(*np.empty((4, 0), np.int64))
    hashes = _rolling_hashes(data, gram_size)
    minima = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    grams_per_window = window_size - gram_size + 1
    while n_covered < grams_per_window:
        step = min(n_covered, grams_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    run_offsets = np.concatenate([[0], change_points, [len(minima)]])
    positions = (minima[run_offsets[:-1]] & _LOW_32_MASK).astype(np.int64)
    return Anchors(
        positions, hashes[positions].view(np.int64), run_offsets[:-1], run_offsets[1:]
    )


def _rolling_hashes(data: bytes, gram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every k-gram from prefix sum differences modulo 2**64."""
    inverse_powers = np.full(len(data), _HASH_BASE_INVERSE, np.uint64).cumprod()
    powers = np.full(len(data), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.cumulative_sum(
        np.frombuffer(data, np.uint8) * inverse_powers, include_initial=True
    )
    return (
        (prefix_sums[gram_size:] - prefix_sums[:-gram_size])
        * powers[gram_size - 1 :]
        * np.uint64(_HASH_BASE)
    )
