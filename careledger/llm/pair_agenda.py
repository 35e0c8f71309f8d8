"""Apply byte-pair encoding (BPE) merges to adjacent symbols in rank order.

Each segment has a priority queue of mergeable adjacent pairs, ordered by rank and then position.
The first pair is merged and its two neighboring pairs are updated, until no mergeable pairs remain.

Short segments are vectorized, with one merge per segment at each step. That is quadratic in
segment length, so long segments use a heap instead. Both methods give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from careledger.llm.batches import to_list_array

LONG_SEGMENT_THRESHOLD = 48

# Small enough for a batch's arrays to fit in the CPU cache.
_SYMBOLS_PER_BATCH = 1 << 15

# Queue entries (rank, position) and pairs (left, right) are each packed into one integer, with the
# first value in the high bits.
_HALF_BITS = 32
_LOW_MASK = (1 << _HALF_BITS) - 1
_NO_MERGE = (1 << 30) << _HALF_BITS
_DELETED = -1


class BpeMerger:
    """Apply BPE ``merges``, each (rank, left, right, merged). Symbols are non-negative integers."""

    def __init__(
        self,
        merges: Sequence[Sequence[int]],
        long_segment_threshold: int = LONG_SEGMENT_THRESHOLD,
    ):
        rank, left, right, merged = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << _HALF_BITS | right)
        self._priorities = np.append(rank << _HALF_BITS, _NO_MERGE)
        self._results = np.append(merged, _DELETED)
        self._long_segment = long_segment_threshold

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the merged symbols of each segment ``symbols[offsets[i] : offsets[i + 1]]``."""
        symbols, lengths = symbols.astype(np.int32), np.diff(offsets)
        for length in np.unique(lengths[lengths > 1]):
            starts = offsets[:-1][lengths == length]
            batch_size = max(1, _SYMBOLS_PER_BATCH // length)
            for batch_start in range(0, len(starts), batch_size):
                positions = starts[
                    batch_start : batch_start + batch_size, None
                ] + np.arange(length)
                if length <= self._long_segment:
                    symbols[positions] = self._side_by_side(symbols[positions])
                else:
                    symbols[positions] = [
                        self._with_heap(row) for row in symbols[positions].tolist()
                    ]
        remaining = np.flatnonzero(symbols != _DELETED)
        return to_list_array(symbols[remaining], np.searchsorted(remaining, offsets))

    def _side_by_side(self, rows: np.ndarray) -> np.ndarray:
        """Merge equal-length segments as vectorized linked lists, separated by a sentinel column."""
        width = rows.shape[1] + 1
        symbols = np.column_stack(
            [rows, np.full(len(rows), _DELETED, np.int64)]
        ).ravel()
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.roll(np.arange(len(symbols)), -1)
        pair_ids = self._pairs.get_indexer(symbols << _HALF_BITS | symbols[next_pos])
        priorities = self._priorities[pair_ids]

        active_rows = np.arange(len(rows))
        while len(active_rows):
            best_pos = active_rows * width + priorities.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = priorities[best_pos] != _NO_MERGE
            active_rows = active_rows[can_merge]
            left = best_pos[can_merge]
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                self._results[pair_ids[left]],
                _DELETED,
                _NO_MERGE,
            )
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            changed = np.concatenate([prev_pos[left], left])
            new_pair_ids = self._pairs.get_indexer(
                symbols[changed] << _HALF_BITS | symbols[next_pos[changed]]
            )
            pair_ids[changed], priorities[changed] = (
                new_pair_ids,
                self._priorities[new_pair_ids],
            )
        return symbols.reshape(-1, width)[:, :-1]

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs, zip(self._priorities.tolist(), self._results.tolist()))
        )

    def _with_heap(self, symbols: list[int]) -> list[int]:
        """Merge one segment using a min-heap.

        ``candidates`` holds the current merge at each position and is used to skip stale entries.
        """
        symbols.append(_DELETED)
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = [*range(1, len(symbols)), 0]
        candidates = [
            self._by_pair.get(symbol << _HALF_BITS | symbols[pos])
            for symbol, pos in zip(symbols, next_pos)
        ]
        heap = [
            candidate[0] + pos for pos, candidate in enumerate(candidates) if candidate
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _LOW_MASK
            if not candidates[left] or candidates[left][0] + left != entry:
                continue
            right = next_pos[left]
            symbols[left], symbols[right], candidates[right] = (
                candidates[left][1],
                _DELETED,
                None,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], left):
                candidates[pos] = self._by_pair.get(
                    symbols[pos] << _HALF_BITS | symbols[next_pos[pos]]
                )
                if candidates[pos]:
                    heappush(heap, candidates[pos][0] + pos)
        return symbols[:-1]
