"""Per-pre-token BPE merging, run inside Arrow batches on the executors.

This module imports nothing from the package, so it is shipped to Python
workers by value and needs no installation there.
"""

from __future__ import annotations

import heapq
import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

CACHE_LIMIT = 1 << 17  # pre-tokens
DOCUMENTS_AT_ONCE = 256


class Merger:
    """Applies ranked merges inside one pre-token: repeatedly the adjacent
    pair of lowest rank, leftmost first, until no pair has a merge."""

    def __init__(self, tokens, merges, unk_id):
        self.ids = {t: i for i, t in enumerate(tokens) if t is not None}
        self.ranks = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.unk = unk_id
        self.cache: dict[str, list[int]] = {}
        self.applied: list[int] | None = None  # the ranks applied, where wanted

    def encode(self, sym: str) -> list[int]:
        hit = self.cache.get(sym)
        if hit is not None:
            return hit
        parts = self.merge(list(sym)) if len(sym) > 1 else [sym]
        out = [self.ids.get(p, self.unk) for p in parts]
        if len(self.cache) >= CACHE_LIMIT:
            self.cache.clear()
        self.cache[sym] = out
        return out

    def merge(self, parts: list[str]) -> list[str]:
        ranks = self.ranks
        n = len(parts)
        nxt = list(range(1, n)) + [-1]
        prv = list(range(-1, n - 1))
        alive = [True] * n
        heap = []
        for i in range(n - 1):
            r = ranks.get((parts[i], parts[i + 1]))
            if r is not None:
                heap.append((r, i, parts[i], parts[i + 1]))
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            if not alive[i] or parts[i] != a:
                continue
            j = nxt[i]
            if j < 0 or parts[j] != b:
                continue
            parts[i] = a + b
            alive[j] = False
            k = nxt[j]
            nxt[i] = k
            if self.applied is not None:
                self.applied.append(ranks[a, b])
            if k >= 0:
                prv[k] = i
                r = ranks.get((parts[i], parts[k]))
                if r is not None:
                    heapq.heappush(heap, (r, i, parts[i], parts[k]))
            p = prv[i]
            if p >= 0:
                r = ranks.get((parts[p], parts[i]))
                if r is not None:
                    heapq.heappush(heap, (r, p, parts[p], parts[i]))
        return [parts[i] for i in range(n) if alive[i]]


def arrow_encoder(shipped, units_col: str, keep: list[str], unk_id: int):
    """``mapInArrow`` function: ``units`` (list of struct<sid, piece>) to
    ``ids`` (list of int), passing ``keep`` columns through.

    Of some documents at a time, each distinct piece is encoded once; the ids of
    all others are copied from there."""

    def run(batches):
        tokens, merges, symbols = shipped.value
        merger = Merger(tokens, merges, unk_id)
        for batch in (b.slice(i, DOCUMENTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            units = batch.column(units_col)
            flat = units.flatten()
            sid = flat.field("sid")
            pieces = flat.field("piece").dictionary_encode()
            # The last list keeps a place for the id of a reserved marker.
            lists = [merger.encode(p.encode().decode("latin-1").translate(symbols)) for p in pieces.dictionary.to_pylist()] + [[0]]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            known = np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum())
            which = pieces.indices.fill_null(len(lists) - 1).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes[which])
            starts = ends - sizes[which]
            ids = known[np.repeat((np.cumsum(sizes) - sizes)[which] - starts, sizes[which]) + np.arange(ends[-1] if len(ends) else 0)]
            ids[starts[sid.is_valid().to_numpy(zero_copy_only=False)]] = sid.drop_null()
            upto = np.cumsum(pc.fill_null(pc.list_value_length(units), 0))
            offsets = np.concatenate([[0], np.concatenate([[0], ends])[upto]])
            cols = [batch.column(name) for name in keep]
            cols.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["ids"])

    return run


def merge_counter(shipped):
    """``mapInArrow`` function: words ``sym`` with their ``freq`` to the tokens that
    merges of each rank save; a null word is one token."""

    def run(batches):
        tokens, merges, _ = shipped.value
        merger = Merger(tokens, merges, None)
        saved = dict.fromkeys([-1], 0)
        for batch in batches:
            for sym, freq in zip(batch.column("sym").to_pylist(), batch.column("freq").to_pylist()):
                saved[-1] += freq * (1 if sym is None else len(sym))
                merger.applied = []
                merger.merge(list(sym or ""))
                for rank in merger.applied:
                    saved[rank] = saved.get(rank, 0) - freq
        yield pa.RecordBatch.from_arrays([pa.array(saved, pa.int32()), pa.array(saved.values(), pa.int64())], ["merge_rank", "tokens"])

    return run


def replayer(rules):
    """``mapInArrow`` function: apply merges (left, right, new), one after the
    other, to the id lists in column ``s``."""

    def run(batches):
        ranks: dict[tuple[int, int], list[int]] = {}
        for rank, (left, right, _) in enumerate(rules.value):
            ranks.setdefault((left, right), []).append(rank)

        def following(pair, after):
            """The pair's next rank that has not had its turn."""
            return next((r for r in ranks.get(pair, ()) if r >= after), len(rules.value))

        for batch in batches:
            words = []
            for ids in batch.column("s").to_pylist():
                turn = 0
                while (turn := min((following(p, turn) for p in zip(ids, ids[1:])), default=len(rules.value))) < len(rules.value):
                    left, right, new = rules.value[turn]
                    out, i = [], 0
                    while i < len(ids):
                        both = i + 1 < len(ids) and ids[i] == left and ids[i + 1] == right
                        out.append(new if both else ids[i])
                        i += 1 + both
                    ids, turn = out, turn + 1
                words.append(ids)
            yield pa.RecordBatch.from_arrays([batch.column("freq"), pa.array(words, pa.list_(pa.int32()))], ["freq", "s"])

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
