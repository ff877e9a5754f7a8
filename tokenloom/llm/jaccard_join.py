"""Documents that share most of their word shingles, as connected groups.

Two documents link when their sets of word shingles reach a Jaccard similarity.
The join finds every link's effect without comparing all pairs:

1. Documents with equal sets form a class; one of each class goes on.
2. Each set is cut into more parts than a linked pair can have differences, so
   a linked pair has equal parts.  Documents with an equal part meet.
3. Those that meet and have a similar profile (one bit for whether the shingles
   of a bin are odd in number; profiles never differ in more bits than the sets
   do in shingles) form a cell.  The number of bins follows the size of the set.
4. In each cell a T-occurrence search finds the links (see ``set_search``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.llm.components import components
from tokenloom.llm.hashing import U64, group_sums, mix, ranges, shingle_sets, slices
from tokenloom.llm.set_search import link
from tokenloom.llm.tables import runs, stored

Batches = Iterator[pa.RecordBatch]
PROFILE_BITS = 256, 1 << 15  # of the smallest and the largest profile


def _levels(largest: int, percent: int) -> np.ndarray:
    """Bounds of set sizes, so that linked sets are in one level or in two
    neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= 2 * largest + 2 or len(bounds) < 3:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds)


def part_keys(members: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of parts of each set, and the index of the set that each belongs to.

    Linked, different sets share a key.  For the level of the larger set, a
    pair differs in at most k members.  Members go to p > k + 1 parts by value,
    so at least p - k parts are equal.  Each set keeps its k + 1 fullest parts
    (ties: the first); the fullest equal part of a pair is among those of both.
    """
    sizes = np.diff(offsets)
    bounds = _levels(int(sizes.max(initial=1)), percent)
    differ = (100 - percent) * 2 * (bounds[1:] - 1) // (100 + percent)
    keys, owners = [], []
    for step in (0, 1):
        level = np.searchsorted(bounds, sizes, side="right") - 1 + step
        at = np.flatnonzero((sizes > 0) & (100 * sizes >= percent * bounds[level] * step) & (differ[level] > 0))
        if not len(at):
            continue
        k = differ[level[at]]
        parts = k + 2 + k // 8
        own = np.repeat(np.arange(len(at)), sizes[at])
        value = members[ranges(offsets[at], sizes[at])]
        part = ((value >> U64(32)) * parts[own].astype(U64) >> U64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (part[1:] != part[:-1]))))
        sums = np.add.reduceat(mix(value, 3), first)
        full, own, part = np.diff(np.append(first, len(value))), own[first], part[first]
        for x in np.flatnonzero(np.bincount(own, minlength=len(at)) <= k):  # its empty parts count too
            empty = np.setdiff1d(np.arange(parts[x]), part[own == x])
            own, part = np.append(own, np.full(len(empty), x)), np.append(part, empty)
            full, sums = np.append(full, 0 * empty), np.append(sums, np.zeros(len(empty), U64))
        order = np.lexsort((part, -full, own))
        own, part, sums = own[order], part[order], sums[order]
        rank = np.arange(len(own)) - np.searchsorted(own, np.arange(len(at)))[own]
        kept = rank <= k[own]
        own, part, sums = own[kept], part[kept], sums[kept]
        keys.append(mix(sums + mix(part.astype(U64) + (level[at][own].astype(U64) << U64(40)), 4)))
        owners.append(at[own])
    if not keys:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _set_hashes(members: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [group_sums(mix(members, salt), offsets).view(np.int64) for salt in (5, 6)]


def profiles(members: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A bit for each bin of each set: whether an odd number of members falls
    into it.  A set has two to four bins a member, within ``PROFILE_BITS``."""
    sizes = np.diff(offsets)
    bins = np.clip(1 << np.ceil(np.log2(2 * np.maximum(sizes, 1))).astype(np.int64), *PROFILE_BITS)
    starts = np.concatenate(([0], np.cumsum(bins)))
    at = (members & np.repeat(bins - 1, sizes).astype(U64)).astype(np.int64) + np.repeat(starts[:-1], sizes)
    odd = np.packbits(np.bincount(at, minlength=starts[-1]).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [odd[i:j] for i, j in zip((starts[:-1] // 8).tolist(), (starts[1:] // 8).tolist())]


class Profiles:
    """Distances between the profiles of a group.  Profiles of different length
    are compared at the shorter one: folding a profile in half adds its bins up."""

    def __init__(self, rows: list[bytes], sizes: np.ndarray):
        self.sizes = sizes
        self.lengths = np.array([len(row) // 8 for row in rows])
        self.members = {n: np.flatnonzero(self.lengths == n) for n in np.unique(self.lengths).tolist()}
        self.place = np.empty(len(rows), np.int64)
        self.tables = {}
        for n, at in self.members.items():
            self.place[at] = np.arange(len(at))
            self.tables[n, n] = np.frombuffer(b"".join(rows[i] for i in at.tolist()), U64).reshape(-1, n)

    def _folded(self, n: int, to: int) -> np.ndarray:
        if (n, to) not in self.tables:
            longer = self._folded(n, 2 * to)
            self.tables[n, to] = longer[:, :to] ^ longer[:, to:]
        return self.tables[n, to]

    def apart(self, x: int) -> np.ndarray:
        """At most the number of members by which each set differs from set ``x``."""
        out = np.abs(self.sizes - self.sizes[x])
        own = int(self.lengths[x])
        for n, at in self.members.items():
            to = min(n, own)
            bits = np.bitwise_count(self._folded(n, to) ^ self._folded(own, to)[self.place[x]])
            out[at] = np.maximum(out[at], bits.sum(axis=1, dtype=np.int64))
        return out


def _describe(k: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                members, offsets = shingle_sets(part.column("text"), k)
                sizes = np.diff(offsets)
                a, b = _set_hashes(members, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(a), pa.array(b),
                     pa.array(profiles(members, offsets), pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "profile"])
    return run


def _part_rows(k: int, percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()  # one document of each set speaks for the task's copies
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                members, offsets = shingle_sets(part.column("text"), k)
                fresh = []
                for i, h in enumerate(_set_hashes(members, offsets)[0].tolist()):
                    if h not in seen:
                        seen.add(h)
                        fresh.append(i)
                at = np.array(fresh, np.int64)
                sizes = np.diff(offsets)[at]
                keys, owners = part_keys(members[ranges(offsets[at], sizes)],
                                         np.concatenate(([0], np.cumsum(sizes))), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), part.column("doc_id").take(pa.array(at[owners]))],
                    ["part", "doc_id"])
    return run


def _similar_profiles(percent: int) -> Callable[[Batches], Batches]:
    """Edges that connect every linked pair of a group, from profiles alone.

    A document within ``near`` of a leader follows it; any other becomes a
    leader.  By the triangle inequality a linked pair has a leader within
    ``far`` of both, so all that is so close to a leader belongs together.  Each
    document gets one edge at most, to the first of those it belongs with.
    """
    def run(batches: Batches) -> Batches:
        for group in runs(batches, "meeting"):
            ids = group.column("class_id").to_numpy()
            size = group.column("n_shingles").to_numpy()
            profile = Profiles(group.column("profile").to_pylist(), size)
            near = (100 - percent) * size // percent
            # Two alone are each other's only possible partner.
            far = np.full(2, near.max()) if len(ids) == 2 else -(-(100 + percent) * (100 - percent) * size // percent**2)
            free, first = np.ones(len(ids), bool), np.arange(len(ids))
            for x in range(len(ids)):
                if free[x]:
                    apart = profile.apart(x)
                    free &= apart > near
                    joined = np.zeros(len(ids), bool)
                    joined[first[apart <= far]] = True
                    first[joined[first]] = joined.argmax()
            moved = first != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])
    return run


def _sets(k: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                members, offsets = shingle_sets(part.column("text"), k)
                sets = [members[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("component"), pa.array(sets, pa.binary())],
                    ["doc_id", "component", "members"])
    return run


def _links(percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for cell in runs(batches, "task"):
            ids = cell.column("doc_id").to_numpy()
            sets = [np.frombuffer(x, U64) for x in cell.column("members").to_pylist()]
            a, b = np.array(link(sets, percent), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])
    return run


def _tasks(sets: DataFrame, block: int) -> DataFrame:
    """A cell of up to ``block`` shingles is one task; a larger one is cut into
    blocks, with a task for every two of them."""
    blocks = sets.groupBy("component").agg(F.ceil(F.sum(F.octet_length("members")) / (8 * block)).alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                         lambda i: F.xxhash64("component", F.least(i, "mine"), F.greatest(i, "mine")))
    return (sets.join(blocks, "component").withColumn("mine", mine)
            .select("doc_id", "members", F.explode(others).alias("task")))


def join_similar(docs: DataFrame, k: int = 5, percent: int = 80, block: int = 500_000) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id (a unique whole number) and text; other columns are
    ignored.  Returns doc_id, n_shingles (size of the set) and component_id, the
    smallest doc_id that the document is connected with, itself included.  A
    text of fewer than ``k`` words has its whole sequence as one shingle.  A
    null, empty or blank text has an empty set and is its own component.
    Repeated rows each give a row; a null doc_id joins nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(docs.mapInArrow(
        _describe(k), "doc_id long, n_shingles long, set_a long, set_b long, profile binary"), "sets")
    classes = stored(described.where("n_shingles > 0").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("class_id")), "classes")

    same_part = Window.partitionBy("part")
    met = (docs.where("doc_id is not null").mapInArrow(_part_rows(k, percent), "part long, doc_id long")
           .select("doc_id", F.count("*").over(same_part).alias("size"),
                   F.bit_xor(F.xxhash64("doc_id")).over(same_part).alias("together"))
           .where("size > 1").select(F.xxhash64("size", "together").alias("meeting"), "doc_id").distinct())
    # Classes first: profiles are wide, so they join what is left last.
    own_class = described.join(classes, ["set_a", "set_b"]).select("doc_id", "class_id")
    profile = described.select(F.col("doc_id").alias("class_id"), "n_shingles", "profile").dropDuplicates(["class_id"])
    groups = met.join(own_class, "doc_id").select("meeting", "class_id").distinct().join(profile, "class_id")
    edges = (groups.repartition("meeting").sortWithinPartitions("meeting", "class_id")
             .mapInArrow(_similar_profiles(percent), "a long, b long"))
    cells = stored(components(edges), "cell-members")  # so that Spark knows its size

    sets = stored(docs.join(cells.withColumnRenamed("node", "doc_id"), "doc_id")
                  .mapInArrow(_sets(k), "doc_id long, component long, members binary"), "cells")
    links = (_tasks(sets, block).repartition("task").sortWithinPartitions("task", "doc_id")
             .mapInArrow(_links(percent), "a long, b long"))
    linked = components(links).withColumnRenamed("node", "class_id")
    classes = classes.join(linked, "class_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component"))
    return described.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, **settings: int) -> DataFrame:
    """The documents without near copies: of each group that ``join_similar``
    finds, the one with the smallest doc_id stays.  Documents without words or
    without doc_id stay."""
    groups = join_similar(docs, **settings)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
