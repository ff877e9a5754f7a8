"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z in lower case.  Everything here works on the
byte buffer of an Arrow column, so no Python object is made per word.  Equal
words have equal hashes; two different words share one with a chance of about
1 in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, dtype=U64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 19
_powers = [np.ones(1, U64), np.ones(1, U64)]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = x + U64((salt * _BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, _SPAN), base, U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text in ``column`` is about ``most``
    bytes at most; a longer text comes alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (a null text
    is empty); the last offset is the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _SPAN)))
        base, stop = starts[i], ends[j - 1]
        up, down = _power_tables(stop - base)
        sums = np.zeros(stop - base + 1, U64)
        np.cumsum(_BYTE[data[base:stop]] * up, out=sums[1:])
        a = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[a]) * down[a]
        i = j
    return mix(out)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and the index of each text's first."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... (counts[0] of them), then the same for the next."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``k`` words of each text, sorted by hash, and
    where each text's begin.  A text of fewer words has its whole sequence as
    one; a text without words has none."""
    tokens, first = words(texts)
    count = np.diff(first)
    total = np.zeros(len(tokens), U64)
    short = np.zeros(len(count), U64)
    factor = 1
    for i in range(k):
        n = len(tokens) - i
        if n > 0:
            total[:n] += tokens[i:] * U64(factor)
        at = (count > i) & (count < k)
        short[at] += tokens[first[:-1][at] + i] * U64(factor)
        factor = factor * _BASE % 2**64
    lengths = np.where(count >= k, count - k + 1, count > 0)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    found = np.empty(offsets[-1], U64)
    full = count >= k
    found[ranges(offsets[:-1][full], lengths[full])] = mix(total[ranges(first[:-1][full], lengths[full])], k)
    few = (count > 0) & ~full
    found[offsets[:-1][few]] = mix(short[few] + count[few].astype(U64), 1)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found[a:b].sort()
    keep = np.ones(len(found), bool)
    keep[1:] = found[1:] != found[:-1]
    keep[offsets[:-1][lengths > 0]] = True
    return found[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values, wrapping at 64 bits; 0 for an empty run."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def byte_trigrams(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, bits: int) -> np.ndarray:
    """For each byte, a bucket (of 2**bits) for it and its two neighbours after
    a translation by ``codes``; a text has a space before and behind it."""
    data = codes[data].astype(np.uint32)
    left, right = np.empty_like(data), np.empty_like(data)
    left[1:], right[:-1] = data[:-1], data[1:]
    inner = offsets[:-1][np.diff(offsets) > 0]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    left[inner], right[ends] = 32, 32
    return ((left << 16 | data << 8 | right) * np.uint32(2654435761)) >> np.uint32(32 - bits)
