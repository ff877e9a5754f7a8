"""T-occurrence search: which sets share enough members with a given one.

Each member has an inverted list of the sets that hold it.  A set similar to
the query occurs on at least T of the query's lists.  The T - 1 longest lists
can't reach T alone, so only the short ones are merged, with a heap; what turns
up there is looked up in the long ones by binary search (DivideSkip).
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np


class SetIndex:
    """Inverted lists over sets of 64-bit members, each an array without repeats."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        flat = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        _, self.lists, self.lengths = np.unique(flat, return_inverse=True, return_counts=True)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        # (list, owner) pairs in order: the lists one after another, each sorted.
        self.entries = np.sort(self.lists * len(sets) + owners)

    def candidates(self, query: int, at_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sets on a short list of the query, how many short lists each is on,
        and the long lists."""
        own = self.lists[self.offsets[query]:self.offsets[query + 1]]
        own = own[np.argsort(self.lengths[own], kind="stable")]
        short, long = np.split(own, [len(own) - at_least + 1])
        short = short[self.lengths[short] > 1]  # others hold the query alone
        n = len(self.sizes)
        merged = heapq.merge(*((self.entries[self.starts[i]:self.starts[i + 1]] - i * n).tolist() for i in short))
        found = [(x, sum(1 for _ in same)) for x, same in groupby(merged) if x != query]
        ids, counts = np.array(found, np.int64).reshape(-1, 2).T
        return ids, counts, long

    def overlap(self, ids: np.ndarray, counts: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Members that each candidate shares with the query."""
        wanted = ids[:, None] + long * len(self.sizes)
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        return counts + (self.entries[at] == wanted).sum(axis=1)


def link(sets: list[np.ndarray], percent: int, chunk: int = 64) -> list[tuple[int, int]]:
    """Pairs (i, j) of sets with 100 * |both| >= percent * |either|, enough of
    them to connect all sets that such pairs connect.

    A set already connected isn't asked for its partners unless several
    components are left; then each set outside the largest one is, which finds
    every pair that crosses two components.
    """
    index = SetIndex(sets)
    component = np.arange(len(sets))
    asked = np.zeros(len(sets), bool)
    pairs = []

    def ask(x: int) -> None:
        asked[x] = True
        n = index.sizes[x]
        ids, counts, long = index.candidates(x, -(-percent * n // 100))
        sizes = index.sizes[ids]
        fits = (100 * sizes >= percent * n) & (100 * n >= percent * sizes)
        ids, counts = ids[fits], counts[fits]
        while len(ids := ids[apart := component[ids] != component[x]]):
            counts = counts[apart]
            both = index.overlap(ids[:chunk], counts[:chunk], long)
            near = 100 * both >= percent * (n + index.sizes[ids[:chunk]] - both)
            for y in ids[:chunk][near].tolist():
                if component[y] != component[x]:
                    pairs.append((x, y))
                    component[component == component[y]] = component[x]
            ids, counts = ids[chunk:], counts[chunk:]

    for x in range(len(sets)):
        if np.count_nonzero(component == component[x]) == 1:
            ask(x)
    main = np.bincount(component).argmax()
    for x in np.flatnonzero((component != main) & ~asked).tolist():
        ask(x)
    return pairs
