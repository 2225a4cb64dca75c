"""Suffix array and longest previous factor (LPF) computation for a bounded set of suffixes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 2**13


def suffix_array(
    content: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``content`` at ``starts`` by their first ``depth`` bytes. None may be shorter.

    Returns the sort order and each suffix's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = sliding_window_view(content, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int32)
    for batch_start in range(1, len(order), _COMPARISON_BATCH_SIZE):
        sorted_prefixes = prefixes[
            order[batch_start - 1 : batch_start + _COMPARISON_BATCH_SIZE]
        ]
        mismatches = sorted_prefixes[1:] != sorted_prefixes[:-1]
        lcp[batch_start : batch_start + _COMPARISON_BATCH_SIZE] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LPF length and the index of the matching earlier suffix for each suffix in sorted order.

    LCP never increases with distance in suffix order, so the best earlier match is the previous or next
    smaller position (Crochemore and Ilie, 2008). The index is undefined when the length is zero.
    """
    prev_lcp, prev_indices = _previous_smaller(positions, lcp)
    next_lcp, next_indices = _previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))
    next_lcp = next_lcp[::-1]
    next_indices = len(positions) - 1 - next_indices[::-1]
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_indices, next_indices
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each previous smaller position by pointer jumping, tracking the minimum LCP along the path."""
    min_lcp = lcp.copy()
    pointers = np.arange(len(positions)) - 1
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
    return min_lcp, pointers
