"""Merging inside a bounded slice of the word table.

A pair with ``n`` occurrences stands in at most ``n`` words, so the words that hold
some of the best pairs are few once training has merged the most frequent ones.
Their pair counts are kept up to date word by word: a merge touches only the words
that hold its pair.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence


def merged(ids: Sequence[int], left: int, right: int, new: int) -> list[int]:
    """``ids`` with each pair replaced, from left to right without overlap."""
    out: list[int] = []
    i, last = 0, len(ids) - 1
    while i <= last:
        if i < last and ids[i] == left and ids[i + 1] == right:
            out.append(new)
            i += 2
        else:
            out.append(ids[i])
            i += 1
    return out


class WordSlice:
    """Some words with all their pairs.

    ``unseen`` bounds how often a pair may stand in words outside the slice, other
    than the pairs that it was made for; 0 when there are no words outside.
    """

    def __init__(self, words: Sequence[tuple[Sequence[int], int]], unseen: int):
        self.words = [list(ids) for ids, _ in words]
        self.freq = [freq for _, freq in words]
        self.unseen = unseen
        self.counts: dict[tuple[int, int], int] = defaultdict(int)
        self.places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for i, ids in enumerate(self.words):
            for pair in zip(ids, ids[1:]):
                self.counts[pair] += self.freq[i]
                self.places[pair].add(i)
        self.heap = [(-n, pair) for pair, n in self.counts.items()]
        heapq.heapify(self.heap)
        # Ids that also stand outside, and the highest count of a pair with one.
        self.reused: set[int] = set()
        self.most_reused = 0

    def best(self) -> tuple[int, int, int] | None:
        """The best pair of the whole table, or None when the slice can't tell."""
        while self.heap and -self.heap[0][0] != self.counts.get(self.heap[0][1], 0):
            heapq.heappop(self.heap)
        if not self.heap:
            return None
        count, (left, right) = -self.heap[0][0], self.heap[0][1]
        certain = count > self.unseen + self.most_reused and not self.reused & {left, right}
        return (left, right, count) if count and (certain or not self.unseen) else None

    def merge(self, left: int, right: int, new: int, reused: bool) -> None:
        """Replace a pair everywhere.  ``reused`` tells that the new id was a token
        before, so it may stand in words outside."""
        changed = set()
        for i in self.places.pop((left, right)):
            old, freq = self.words[i], self.freq[i]
            self.words[i] = ids = merged(old, left, right, new)
            before, after = list(zip(old, old[1:])), list(zip(ids, ids[1:]))
            for pair in before:
                self.counts[pair] -= freq
            for pair in after:
                self.counts[pair] += freq
            kept = set(after)
            for pair in set(before) - kept - {(left, right)}:
                self.places[pair].discard(i)
            for pair in kept:
                self.places[pair].add(i)
            changed.update(before, after)
        for pair in changed:
            if self.counts[pair]:
                heapq.heappush(self.heap, (-self.counts[pair], pair))
            else:
                del self.counts[pair]
        if reused and self.unseen:
            self.reused.add(new)
            changed = self.counts
        if self.reused:
            self.most_reused = max([self.most_reused, *(self.counts.get(p, 0) for p in changed if self.reused & set(p))])
