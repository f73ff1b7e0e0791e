"""Bin packing by local search: fill sequences of fixed capacity with whole pieces."""

from __future__ import annotations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of every piece: longest first, each into the fullest bin with room for it."""
    bins = np.empty(len(sizes), dtype=np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps, opened = 0, 0  # bit g of gaps is set while some bin has g tokens free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b = capacity, opened
            opened += 1
        bins[i] = b
        left = gap - size
        with_gap[left].append(b)
        gaps |= 1 << left
    return bins


class _Search:
    """Exchanges pieces between underfull bins; every step raises the sum of squared fills."""

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self.sizes, self.bins, self.capacity = sizes, bins.copy(), capacity
        self.fills = np.bincount(bins, weights=sizes).astype(np.int64)

    def used(self) -> int:
        return np.count_nonzero(self.fills)

    def put(self, pieces: np.ndarray, b: int) -> None:
        pieces = pieces[pieces >= 0]
        np.subtract.at(self.fills, self.bins[pieces], self.sizes[pieces])
        self.fills[b] += self.sizes[pieces].sum()
        self.bins[pieces] = b

    def open_pieces(self) -> np.ndarray:
        """Pieces of underfull bins, by bin; of equal pieces in one bin two are enough to try."""
        pieces = np.flatnonzero(self.fills[self.bins] < self.capacity)
        pieces = pieces[np.lexsort((self.sizes[pieces], self.bins[pieces]))]
        kind = self.bins[pieces] * (self.capacity + 1) + self.sizes[pieces]
        return pieces[np.r_[True, True, kind[2:] != kind[:-2]][:len(pieces)]]

    def exchange(self, given: np.ndarray, homes: np.ndarray, taken: np.ndarray) -> bool:
        """Let bins of ``homes`` give pieces (rows of two, -1 for none) for more of another bin's ``taken``.

        Each home looks for what fills it best. The steps that raise the squared fill most
        are made, one for each bin at most; false if there is none.
        """
        total = np.where(taken >= 0, self.sizes[taken], 0).sum(axis=1)
        source = self.bins[taken[:, 0]]
        order = np.lexsort((-self.fills[source], total))  # of equal ones, the last is from the emptiest bin
        taken, total, source = taken[order], total[order], source[order]
        back = np.where(given >= 0, self.sizes[given], 0).sum(axis=1)
        best = np.searchsorted(total, back + self.capacity - self.fills[homes], side="right") - 1
        while (own := (best >= 0) & (source[best] == homes)).any():
            best[own] -= 1
        more = np.where(best >= 0, total[best] - back, 0)
        gain = np.where(more > 0, more * (more + self.fills[homes] - self.fills[source[best]]), 0)
        changed = set()
        for k in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)].tolist():
            home, other = int(homes[k]), int(source[best[k]])
            if home not in changed and other not in changed:
                changed |= {home, other}
                self.put(given[k], other)
                self.put(taken[best[k]], home)
        return bool(changed)

    def improve(self) -> bool:
        """Moves if there are any, else exchanges of one piece for one, else of two for one or one for two."""
        pieces = self.open_pieces()
        if not len(pieces):
            return False
        homes = self.bins[pieces]
        single = np.stack([pieces, np.full(len(pieces), -1)], axis=1)
        opened = np.unique(homes)
        if self.exchange(np.full((len(opened), 2), -1), opened, single) or self.exchange(single, homes, single):
            return True
        for apart in range(1, len(pieces)):
            same = homes[apart:] == homes[:-apart]
            if not same.any():
                break
            pair = np.stack([pieces[apart:][same], pieces[:-apart][same]], axis=1)
            if self.exchange(pair, self.bins[pair[:, 0]], single) or self.exchange(single, homes, pair):
                return True
        return False


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of every piece, in as few bins as the search finds.

    Starts from best-fit decreasing. Then underfull bins exchange pieces, one for one or
    two for one, or take a piece, as long as that raises the sum of squared fills; so some
    bins fill up and others empty. The search ends where no such step is left, or at the
    lower bound, the total size over the capacity.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    bins = best_fit_decreasing(sizes, capacity)
    if not len(sizes):
        return bins
    search = _Search(sizes, bins, capacity)
    fewest = -(-int(sizes.sum()) // capacity)
    while search.used() > fewest and search.improve():
        pass
    return search.bins
