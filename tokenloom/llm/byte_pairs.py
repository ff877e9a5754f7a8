"""Byte-level BPE from a ``tokenizer.json`` file: texts to token ids and back.

A text is cut into pieces (contractions, letters, digits, symbols, white space).
Within a piece, the merge of the lowest rank comes first, the leftmost of equal
ones.  Possible merges wait in a heap; symbols are a linked list, so a merge
takes the same time wherever it is.  Entries whose symbols have changed since
are skipped.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.hashing import ranges, slices

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces whose ids a worker remembers before it starts anew.
REMEMBERED = 1 << 18


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself where
    it is visible, else the next free one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """The tokenizer of one ``tokenizer.json``, given as its text."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type", "BPE") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") \
                or spec.get("normalizer") or not before.get("use_regex", True):
            raise ValueError("only plain byte-level BPE is supported")
        symbols, vocab = byte_symbols(), model["vocab"]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.byte_ids = [0] * 256
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = vocab[symbol]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left] * self.size + vocab[right]] = rank, vocab[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        strings = [b""] * self.size
        for token, i in vocab.items():
            strings[i] = bytes(symbols[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            strings[i] = token.encode()
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.known: dict[str, bytes] = {}

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_ids[b] for b in piece.encode()]
        n, size, merges = len(ids), self.size, self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [found[0] * n + i for i in range(n - 1) if (found := merges.get(ids[i] * size + ids[i + 1]))]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            j = after[i]
            if ids[i] < 0 or j == n or (found := merges.get(ids[i] * size + ids[j])) is None or found[0] != rank:
                continue
            ids[i], ids[j], after[i] = found[1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if found := merges.get(ids[i] * size + ids[after[i]]):
                    heapq.heappush(heap, found[0] * n + i)
            if before[i] >= 0 and (found := merges.get(ids[before[i]] * size + ids[i])):
                heapq.heappush(heap, found[0] * n + before[i])
        return [i for i in ids if i >= 0]

    def _pieces(self, text: str) -> bytes:
        pieces, known = PIECES.findall(text), self.known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for piece in set(pieces).difference(known):
                known[piece] = np.array(self.merge(piece), np.int32).tobytes()
            return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; a special token's string in the text becomes its id."""
        text = text or ""
        found, last = [], 0
        for mark in self.marks.finditer(text) if self.marks else ():
            found += [self._pieces(text[last:mark.start()]), np.int32(self.special[mark[0]]).tobytes()]
            last = mark.end()
        return np.frombuffer(b"".join([*found, self._pieces(text[last:])]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings in a row; malformed UTF-8 becomes U+FFFD."""
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])].tobytes().decode("utf-8", "replace")


Work = Callable[[BytePairs, pa.Array], pa.Array]


@lru_cache(2)
def _loaded(description: str) -> BytePairs:
    """The tokenizer, kept with what it remembers for a worker's next tasks."""
    return BytePairs(description)


def _mapped(docs: DataFrame, tokenizer: str | Path, *steps: tuple[str, str, str, Work]) -> DataFrame:
    """``docs`` with a column for each step (its name, type, source column and
    how it is made), all made by one worker."""
    given = docs.drop(*(step[0] for step in steps))
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))  # as large as the vocabulary
    by_text = steps[0][2] == "text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20) if by_text else [batch]:
                made: dict[str, pa.Array] = {}
                for column, _, source, work in steps:
                    made[column] = work(tokenizer, made[source] if source in made else part.column(source))
                yield pa.RecordBatch.from_arrays([*part.columns, *made.values()], [*part.schema.names, *made])
    return given.mapInArrow(run, given.withColumns({s[0]: F.lit(None).cast(s[1]) for s in steps}).schema)


def _encode(tokenizer: BytePairs, texts: pa.Array) -> pa.Array:
    found = [tokenizer.encode(t) for t in texts.to_pylist()]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.zeros(0, np.int32))


def _decode(tokenizer: BytePairs, ids: pa.Array) -> pa.Array:
    flat, offsets = ids.flatten().to_numpy(), np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0))))
    return pa.array([tokenizer.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())


def encode(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """``docs`` with ids, the token ids of the column text.

    ``tokenizer`` is the path of a ``tokenizer.json`` that the driver can read.
    A null or empty text has no tokens.  No begin or end tokens are added.  A
    column named ids is replaced; all others stay.
    """
    return _mapped(docs, tokenizer, ("ids", "array<int>", "text", _encode))


def decode(encoded: DataFrame, tokenizer: str | Path, column: str = "text") -> DataFrame:
    """``encoded`` with the text of its column ids, special tokens included, in
    ``column``, which is replaced.  Null ids give an empty text."""
    return _mapped(encoded, tokenizer, (column, "string", "ids", _decode))


def encode_and_decode(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """``docs`` with ids as from ``encode`` and decoded, the text that ``decode``
    makes of them, in one pass over the texts.  Columns of these names are
    replaced."""
    return _mapped(docs, tokenizer, ("ids", "array<int>", "text", _encode), ("decoded", "string", "ids", _decode))
