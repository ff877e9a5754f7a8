"""Find benchmark items in documents, also with a few characters changed.

An item of n characters may differ in up to k of them (inserted, deleted or
replaced).  Cut into k + 1 pieces, at least one is in the text unchanged.  One
pass over a text finds all pieces of all items; around each hit, the edit
distance decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of items that one automaton holds; more items take more passes.
PASS_CHARS = 1 << 20


def plain(text: str | None) -> str:
    """Lower case, with single spaces: the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """(errors, end) of the stretch of ``text`` closest to ``item``, the first
    of several; bit-parallel, a column of the distance table at a time."""
    at: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, errors = full, 0, len(item)
    best = errors, 0
    for end, c in enumerate(text, 1):
        same = at.get(c, 0)
        zero = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(zero | up) & full, up & zero
        if right & last:
            errors += 1
        elif left & last:
            errors -= 1
            if errors < best[0]:
                best = errors, end
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
    return best


class ItemFinder:
    """Finds items, given as (id, text), with up to ``percent`` of their
    characters changed."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = [(i, t, len(t) * percent // 100) for i, t in ((i, plain(t)) for i, t in items) if t]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * j // (errors + 1) for j in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """(id, errors, start, end) of items in the plain form of the text;
        stretches of one item that overlap count once."""
        if not self.items:
            return
        text = plain(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for end, places in self.pieces.iter(text):
            for n, offset in places:
                starts[n].add(end + 1 - offset)
        for n, found in starts.items():
            name, item, most = self.items[n]
            clear = 0
            for start in sorted(found):
                if start + most < clear:  # inside the last match
                    continue
                first = max(start - most, 0)
                errors, end = best_match(item, text[first:start + len(item) + most])
                if errors <= most:
                    back = text[first:first + end][::-1]
                    length = best_match(item[::-1], back)[1]
                    clear = first + end
                    yield name, errors, clear - length, clear


def find_items(docs: DataFrame, items: DataFrame, percent: int = 6) -> DataFrame:
    """The places where benchmark items stand in documents.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  An item may differ from the document in up to ``percent`` of
    its characters; case and the kind of white space don't count.  Returns
    doc_id, item_id, errors, start and end (in the text's plain form, see
    ``plain``), a row for each place.  Null and blank texts hold no item, and
    null and blank items are nowhere.  Repeated rows each count.

    Items go to the tasks in passes of about ``PASS_CHARS`` characters.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for i in range(passes):
        mine = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()]
        part = docs.mapInArrow(_scan(mine, percent), "doc_id long, item_id long, errors int, start int, end int")
        found = part if found is None else found.union(part)
    return found


def _scan(items: list[tuple[int, str]], percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, percent)
        for batch in batches:
            rows = [(doc.as_py(), *hit) for doc, text in zip(*batch.columns) for hit in finder.find(text.as_py())]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.int32()] * 3))],
                ["doc_id", "item_id", "errors", "start", "end"])
    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 6) -> DataFrame:
    """The documents that hold no item; rows without doc_id stay."""
    return docs.join(find_items(docs, items, percent).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
