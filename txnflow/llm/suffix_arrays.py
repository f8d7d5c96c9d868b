"""Suffix and longest-previous-factor (LPF) arrays over a bounded block of bytes, built within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix of ``data`` at ``starts``, return its longest common prefix length with any earlier suffix.

    A suffix is earlier if its value in ``doc_ids`` is smaller. Suffixes are sorted and compared on their first
    ``depth`` bytes and must be at least that long. In suffix order, the best earlier match is the nearest entry
    with a smaller id on either side (Crochemore and Ilie, 2008).
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    doc_ids = doc_ids[suffix_array]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(
        _previous_match_lengths(prefixes, doc_ids),
        _previous_match_lengths(prefixes[::-1], doc_ids[::-1])[::-1],
    )
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using binary lifting over a sparse table."""
    minima = [np.append(values, np.iinfo(values.dtype).min)]
    while (span := 1 << len(minima) - 1) < len(values):
        next_level = minima[-1].copy()
        np.minimum(
            minima[-1][span:-1], minima[-1][: -span - 1], out=next_level[span:-1]
        )
        minima.append(next_level)
    nearest = np.arange(-1, len(values) - 1)
    for level in reversed(range(len(minima))):
        nearest -= (minima[level][nearest] >= values) * (1 << level)
        np.maximum(nearest, -1, out=nearest)
    return nearest


def _previous_match_lengths(prefixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    neighbours = previous_smaller(doc_ids)
    mismatches = np.ones((len(prefixes), prefixes.shape[1] + 1), bool)
    np.not_equal(prefixes, prefixes[neighbours], out=mismatches[:, :-1])
    return np.where(neighbours >= 0, mismatches.argmax(axis=1), 0)
