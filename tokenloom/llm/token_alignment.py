"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Both tokenizers cut the same bytes.  Where their tokens end together, a group
ends; tokens that share bytes are linked.  A pair of token ids counts once for each
document that links it, and its contribution goes back to all these documents.

The links are far more than fit in memory.  Each task sorts them into runs, cut by
the first tokenizer's id and compressed with zstd.  For each part of the ids, a heap
merges the runs in the order of these ids: once all pairs of an id are summed up, its
highest count is known, and the counts go back to the runs that they came from.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.byte_pairs import PIECES, BytePairs
from tokenloom.llm.hashing import ranges, slices
from tokenloom.llm.tables import runs as grouped
from tokenloom.llm.tables import stored

#: Parts of the first tokenizer's ids; a task merges one at a time.
PARTS = 512
#: Links, and documents, of a run.
RUN_LINKS, RUN_DOCS = 4 << 20, 1 << 16
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: tiktoken fails on far longer runs of white space than this.
LONG_SPACE = re.compile(r"\s{1000}")


class Aligner:
    """A byte-level BPE tokenizer (a) and a sentencepiece one (b)."""

    def __init__(self, description: str, pieces: bytes):
        self.a = BytePairs(description)
        made = [token for _, token in self.a.merges.values()]
        # Where ids rise with the merges' ranks, tiktoken gives the same ids sooner.
        self.fast = tiktoken.Encoding("", pat_str=PIECES.pattern, special_tokens={}, mergeable_ranks={
            self.a.bytes[s:s + n].tobytes(): i for i, (s, n) in enumerate(zip(self.a.starts.tolist(), self.a.lengths.tolist())) if n
        }) if made == sorted(set(made)) else None
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.size = self.b.get_piece_size()
        strings = [self._string(i) for i in range(self.size)]
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        # Ids as text, with what follows them inside and at the end of a group.
        self.names = [np.array([f"{i}{end}" for i in range(size) for end in ends], object)
                      for size, ends in ((self.a.size, ",|"), (self.size, ",;"))]
        self.span = -(-self.a.size // PARTS)

    def _string(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _ids(self, text: str) -> np.ndarray:
        if self.fast is None or LONG_SPACE.search(text):
            return self.a.encode(text)
        return np.array(self.fast.encode_ordinary(text), np.int64)

    def align(self, text: str | None, b: list[int]) -> tuple[list[int], str, np.ndarray]:
        """Sizes (as in COUNTS), groups and linked pairs of one text."""
        given = np.frombuffer(f" {text}".encode(), np.uint8) if text else np.zeros(0, np.uint8)
        a, b = self._ids(f" {text}" if text else ""), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.lengths[b])
        if not len(given) or not len(b) or not ends_a[-1] == ends_b[-1] == len(given) \
                or not np.array_equal(self.a.bytes[ranges(self.a.starts[a], self.a.lengths[a])], given) \
                or not np.array_equal(self.bytes[ranges(self.starts[b], self.lengths[b])], given):
            return [0, 0, 0, 0], "", np.zeros(0, np.int64)
        cut = np.zeros(len(given) + 1, np.int8)
        cut[ends_a] = 1
        cut[ends_b] += 2
        # Each stretch between neighbouring ends belongs to one token of either side.
        ends = np.flatnonzero(cut)
        last_a, last_b = cut[ends_a] == 3, cut[ends_b] == 3
        left, right = a[np.searchsorted(ends_a, ends)].astype(np.int64), b[np.searchsorted(ends_b, ends)]
        # In each group, ids of a come before ids of b.
        place = np.concatenate((2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1))
        names = np.concatenate((self.names[0][2 * a + last_a], self.names[1][2 * b + last_b]))
        groups = "".join(names[np.argsort(place, kind="stable")].tolist())[:-1]
        return [len(a), len(b), int(last_a.sum()), len(ends)], groups, (left % PARTS * self.span + left // PARTS) * self.size + right


@lru_cache(1)
def _loaded(description: str, pieces: bytes) -> Aligner:
    return Aligner(description, pieces)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype("<i8" if i == 0 else "<i4").tobytes() for i, c in enumerate(columns)), 1)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of equal length, of 8 and 4 bytes a value."""
    raw = zstandard.decompress(data)
    n = len(raw) // 12
    return np.frombuffer(raw, "<i8", n), np.frombuffer(raw, "<i4", n, 8 * n)


def _run(links: list[np.ndarray], span: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The links of some documents, sorted by pair and document: for each part,
    its pairs with the number of documents, and the documents with their links."""
    sizes = [len(x) for x in links]
    keys = np.concatenate(links) * RUN_DOCS + np.repeat(np.arange(len(links)), sizes)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(first, append=len(keys)), keys[first]
    pairs, docs = keys // RUN_DOCS, keys % RUN_DOCS
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    heads, freq = pairs[first], np.diff(first, append=len(pairs))
    parts = heads // span
    cuts = [*np.flatnonzero(np.diff(parts, prepend=-1)).tolist(), len(heads)]
    ends = np.append(first, len(pairs))
    for i, j in zip(cuts, cuts[1:]):
        rows = slice(ends[i], ends[j])
        yield int(parts[i]), _packed(heads[i:j], freq[i:j]), _packed(docs[rows], times[rows])


def _aligned(docs: DataFrame, byte_pairs: str | Path, pieces: str | Path, digest: bool, count: bool) -> DataFrame:
    """A row for each document, and, with ``count``, one for each part of each run."""
    # Both are as large as a vocabulary.  Special tokens in texts are plain text.
    spec = json.loads(Path(byte_pairs).read_text("utf-8")) | {"added_tokens": []}
    shared = docs.sparkSession.sparkContext.broadcast((json.dumps(spec), Path(pieces).read_bytes()))
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, run long, n int, {', '.join(f'{c} long' for c in COUNTS)}, groups string, part int, pairs binary, docs binary"
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.string(), pa.int32(), pa.binary(), pa.binary()]
    names = ["doc_id", "run", "n", *COUNTS, "groups", "part", "pairs", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*shared.value)
        number, links, held, ids = TaskContext.get().partitionId() << 32, [], 0, pa.int64()

        def closed() -> Iterator[pa.RecordBatch]:
            if held:
                for part, pairs, found in _run(links, aligner.span * aligner.size):
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                        [None, number, *[None] * 6, part, pairs, found], [ids, *types])], names)
        for batch in batches:
            ids = batch.column("doc_id").type
            for some in slices(batch, "text", 1 << 20):
                texts = some.column("text").to_pylist()
                rows = []
                for text, b in zip(texts, aligner.b.encode([t or "" for t in texts], num_threads=1)):
                    sizes, groups, found = aligner.align(text, b)
                    if digest and groups:
                        groups = hashlib.sha256(groups.encode()).hexdigest()
                    rows.append([number, len(links), *sizes, groups, None, None, None])
                    if count:
                        links.append(found)
                        held += len(found)
                        if held >= RUN_LINKS or len(links) == RUN_DOCS:
                            yield from closed()
                            number, links, held = number + 1, [], 0
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *map(pa.array, zip(*rows), types)], names)
        yield from closed()
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def align(docs: DataFrame, byte_pairs: str | Path, pieces: str | Path) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups`` of each text: groups as
    ``a1,a2|b1;a3|b2,b3``, the ids of either tokenizer in order.

    ``byte_pairs`` is the path of a byte-level ``tokenizer.json``, ``pieces`` that
    of a sentencepiece model, both readable by the driver.  Texts get a space in
    front, as the second does by itself.  Null and empty texts, and those that a
    tokenizer can't give back byte for byte, have no tokens and empty groups.
    Repeated rows stay; other columns are left out.
    """
    return _aligned(docs, byte_pairs, pieces, False, False).select("doc_id", *COUNTS, "groups")


def _merged(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, slice]], np.ndarray]]:
    """Pairs of each id in turn, how many documents link them, and where in which
    runs they stand; last, which pair each place holds."""
    found = [_unpacked(p) for p in table["pairs"].to_pylist()]
    size = table["size"][0].as_py()
    starts = []
    for pairs, _ in found:
        ids = pairs // size
        cuts = np.append(np.flatnonzero(np.diff(ids, prepend=-1)), len(ids))
        starts.append((ids[cuts[:-1]].tolist(), cuts.tolist()))
    heap = [(ids[0], i, 0) for i, (ids, _) in enumerate(starts)]
    heapq.heapify(heap)
    while heap:
        now, places = heap[0][0], []
        while heap and heap[0][0] == now:
            _, i, k = heap[0]
            ids, cuts = starts[i]
            places.append((i, slice(cuts[k], cuts[k + 1])))
            if k + 1 < len(ids):
                heapq.heapreplace(heap, (ids[k + 1], i, k + 1))
            else:
                heapq.heappop(heap)
        pairs, which = np.unique(np.concatenate([found[i][0][s] for i, s in places]), return_inverse=True)
        totals = np.zeros(len(pairs), np.int64)
        np.add.at(totals, which, np.concatenate([found[i][1][s] for i, s in places]))
        yield pairs, totals, places, which


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of each run, the counts of its pairs over the whole corpus;
    the highest of an id are marked."""
    for table in grouped(batches, "part"):
        counts = [np.zeros(len(_unpacked(p)[0]), np.int64) for p in table["pairs"].to_pylist()]
        for _, totals, places, which in _merged(table):
            marked, at = (2 * totals + (totals == totals.max()))[which], 0
            for i, where in places:
                n = where.stop - where.start
                counts[i][where] = marked[at:at + n]
                at += n
        for i, found in enumerate(counts):
            yield pa.RecordBatch.from_arrays([
                table["run"][i:i + 1].combine_chunks(), table["part"][i:i + 1].combine_chunks(),
                pa.array([zstandard.compress(found.tobytes(), 1)], pa.binary())], ["run", "part", "counts"])


def _table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in grouped(batches, "part"):
        size, span = table["size"][0].as_py(), table["span"][0].as_py()
        for pairs, totals, _, _ in _merged(table):
            left, right = pairs // size, pairs % size
            yield pa.RecordBatch.from_arrays([
                pa.array((left % span * PARTS + left // span).astype(np.int32)), pa.array(right.astype(np.int32)),
                pa.array(totals), pa.array(totals == totals.max())], ["a", "b", "docs", "best"])


def _given_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the counts add up to in each document of a run.  A part's counts and
    its documents come one after the other."""
    def closed() -> pa.RecordBatch:
        n = np.flatnonzero(sums)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), last)), pa.array(n.astype(np.int32)),
                                           pa.array(best[n]), pa.array(sums[n])], ["run", "n", "n_best", "count_sum"])
    last, marked, freq = None, None, None
    for batch in batches:
        for run, pairs, docs, counts in zip(*(batch.column(c) for c in ("run", "pairs", "docs", "counts"))):
            if run.as_py() != last:
                if last is not None:
                    yield closed()
                last, best, sums = run.as_py(), np.zeros(RUN_DOCS, np.int64), np.zeros(RUN_DOCS, np.int64)
            if counts.is_valid:
                marked = np.frombuffer(zstandard.decompress(counts.as_py()), np.int64)
                continue
            freq = _unpacked(pairs.as_py())[1]
            found, times = _unpacked(docs.as_py())
            of_pair = np.repeat(marked, freq)
            np.add.at(sums, found, (of_pair >> 1) * times)
            np.add.at(best, found, (of_pair & 1) * times)
    if last is not None:
        yield closed()


def _sizes(byte_pairs: str | Path, pieces: str | Path) -> tuple[int, int]:
    aligner = Aligner(json.dumps(json.loads(Path(byte_pairs).read_text("utf-8")) | {"added_tokens": []}), Path(pieces).read_bytes())
    return aligner.size, aligner.span


def _by_part(found: DataFrame, size: int, span: int) -> DataFrame:
    return (found.where("part is not null").select("part", "run", "pairs", F.lit(size).alias("size"), F.lit(span).alias("span"))
            .repartition("part").sortWithinPartitions("part", "run"))


def count_pairs(docs: DataFrame, byte_pairs: str | Path, pieces: str | Path) -> DataFrame:
    """``a, b, docs, best`` for each pair of token ids that overlap somewhere: how
    many documents link them, and whether no other b does so more often for a."""
    found = stored(_aligned(docs, byte_pairs, pieces, True, True), "links")
    return _by_part(found, *_sizes(byte_pairs, pieces)).mapInArrow(_table, "a int, b int, docs long, best boolean")


def weigh_links(docs: DataFrame, byte_pairs: str | Path, pieces: str | Path) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum`` of
    each document: n_best of its links hold a most frequent pair of their first id,
    as ``count_pairs`` tells; count_sum adds up the counts of all its links.

    groups_sha256 digests the groups of ``align`` (empty without tokens), which
    also tells what happens to odd texts.  An empty table gives an empty one.
    """
    found = stored(_aligned(docs, byte_pairs, pieces, True, True), "links")
    counts = _by_part(found, *_sizes(byte_pairs, pieces)).mapInArrow(_counted, "run long, part int, counts binary")
    none = F.lit(None).cast("binary")
    rows = counts.select("run", "part", F.lit(0).alias("turn"), none.alias("pairs"), none.alias("docs"), "counts").union(
        found.where("part is not null").select("run", "part", F.lit(1), "pairs", "docs", none))
    sums = (rows.repartition("run").sortWithinPartitions("run", "part", "turn")
            .mapInArrow(_given_back, "run long, n int, n_best long, count_sum long"))
    zero = F.lit(0).cast("long")
    return found.where("part is null").join(sums, ["run", "n"], "left").select(
        "doc_id", *COUNTS, F.col("groups").alias("groups_sha256"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))
