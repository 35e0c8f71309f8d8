"""Vectorised suffix arrays and longest common prefix (LCP) arrays for integer sequences.

A sequence must end in a unique sentinel symbol so that no comparison runs past its end.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix, in lexicographic order of the suffixes.

    Uses prefix doubling, re-sorting only the suffixes still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_order = np.arange(size)
    rank = np.empty(size, dtype=np.int64)
    unsorted_positions = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(unsorted_positions):
        key_order = np.argsort(keys)
        suffix_order[unsorted_positions] = suffixes = suffix_order[unsorted_positions][
            key_order
        ]
        is_group_start = np.concatenate([[True], np.diff(keys[key_order]) != 0, [True]])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], unsorted_positions, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        unsorted_positions = unsorted_positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_order`` with its predecessor.

    Only neighbours preceded by different symbols are compared. Any other pair extends to the left,
    and its common prefix ends where that of the longer pair does (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009).
    """
    left_maximal = np.flatnonzero(np.diff(symbols[suffix_order - 1]))
    previous = suffix_order[left_maximal]
    current = suffix_order[left_maximal + 1]
    ends = np.arange(len(symbols))
    ends[current] += _match_lengths(symbols, previous, current)
    return np.maximum.accumulate(ends)[suffix_order] - suffix_order


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of all repeated spans not contained in a longer one.

    Suffixes that share a prefix form an interval of the suffix array. The depth of the innermost
    interval containing a suffix, which is the larger of its LCPs with its two neighbours, is the
    length of the longest repeat starting there. That repeat is maximal unless the repeat starting
    one symbol earlier extends as far.
    """
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    repeat_lengths = np.empty_like(suffix_order)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.append(lcp[1:], 0))
    ends = np.arange(len(symbols)) + repeat_lengths
    starts = np.flatnonzero((repeat_lengths > 0) & (np.diff(ends, prepend=0) > 0))
    return starts, ends[starts]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length, in doubling steps of at most ``len(symbols)`` comparisons."""
    lengths = np.zeros(len(left), dtype=np.int64)
    active = np.flatnonzero(symbols[left] == symbols[right])
    step = 1
    while len(active):
        step = min(2 * step, len(symbols) // len(active))
        offsets = lengths[active, None] + np.arange(step)
        left_symbols = symbols.take(left[active, None] + offsets, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        active = active[~has_mismatch]
    return lengths
