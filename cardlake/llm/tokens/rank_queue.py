"""A priority queue with one bucket per merge rank, indexed by a hierarchical bitmap."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions, keyed by ranks in ``[0, size)``.

    A set bit in the leaf bitmap marks a non-empty bucket, and a set bit at a higher level marks a
    non-zero word in the level below. Finding the minimum rank takes one find-first-set per level,
    with three levels for up to 262,144 ranks. Deletion is lazy: stale entries stay in the queue
    and the caller skips them.
    """

    def __init__(self, size: int) -> None:
        self._size = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps = [[0] * (size // _WORD_BITS + 1)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * (len(self._bitmaps[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks of ``size`` or more are ignored."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        count = int(ranks.searchsorted(self._size))
        if not count:
            return
        run_starts = [
            0,
            *((ranks[1:count] != ranks[: count - 1]).nonzero()[0] + 1).tolist(),
        ]
        for rank, (start, stop) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts, count])
        ):
            if rank not in self._buckets:
                self._open_bucket(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions. The positions are unordered."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] &= ~(1 << bit)
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open_bucket(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] |= 1 << bit
