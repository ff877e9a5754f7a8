"""The languages of a text, word by word.

Each word has a score for each language, from the byte trigrams of texts whose
language is known.  Only languages written in the word's script come into
question.  The best sequence of languages pays a penalty for each switch, so a
foreign name doesn't start a new span, but a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.hashing import byte_trigrams, slices, text_bytes, word_spans
from tokenloom.llm.sums import PARTS, array_total, as_parts

BITS = 16
#: First code point and the script from there on; "" stands for no letters.
SCRIPTS = [
    (0x00AA, "Latin"), (0x00AB, ""), (0x00B5, "Greek"), (0x00B6, ""), (0x00BA, "Latin"), (0x00BB, ""),
    (0x00C0, "Latin"), (0x00D7, ""), (0x00D8, "Latin"), (0x00F7, ""), (0x00F8, "Latin"), (0x02B0, ""),
    (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, ""), (0x0B80, "Tamil"), (0x0C00, "Telugu"),
    (0x0C80, ""), (0x0E00, "Thai"), (0x0E80, ""), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, ""),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""), (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"),
    (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""), (0x20000, "Han"), (0x32000, ""),
]
_NAMES = ["", "Latin", *sorted({name for _, name in SCRIPTS} - {"", "Latin"})]
_FIRST = np.array([0, *(start for start, _ in SCRIPTS)])
_SCRIPT = np.array([0, *(_NAMES.index(name) for _, name in SCRIPTS)], np.uint8)
_LETTER = np.array([chr(i).isalpha() for i in range(SCRIPTS[-1][0] + 1)])  # digits and signs of a script are none
_ASCII = np.array([chr(i).isalpha() for i in range(128)] + [False] * 128).astype(np.uint8)
#: Lower case; ASCII other than letters counts as space.
_CODES = np.array([ord(chr(i).lower()) if i > 127 or chr(i).isalpha() else 32 for i in range(128)]
                  + list(range(128, 256)), np.uint8)


def script_of_bytes(data: np.ndarray) -> np.ndarray:
    """For the first byte of each letter its script's number, else 0."""
    out = _ASCII[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        b = [np.take(data, at + i, mode="clip").astype(np.int64) for i in range(4)]
        tail = [x & 0x3F for x in b]
        code = np.where(b[0] < 0xE0, (b[0] & 0x1F) << 6 | tail[1],
                        np.where(b[0] < 0xF0, (b[0] & 0x0F) << 12 | tail[1] << 6 | tail[2],
                                 (b[0] & 0x07) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3]))
        out[at] = _SCRIPT[np.searchsorted(_FIRST, code, side="right") - 1] * _LETTER[np.minimum(code, len(_LETTER) - 1)]
    return out


@dataclass
class Languages:
    """Scores of byte trigrams (bucket x language) and the scripts that each
    language is written in (script x language)."""

    names: list[str]
    weights: np.ndarray
    written: np.ndarray


def learn_languages(docs: DataFrame) -> Languages:
    """Learn from all rows of ``docs`` (text, lang) that have both.

    Trigrams and letters are counted for each language in every task and added
    up.  What is kept grows with the number of languages, not of rows.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    names = sorted(r.lang for r in docs.select("lang").distinct().collect())
    width, n = (1 << BITS) + len(_NAMES), len(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n, width))
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                data, offsets = text_bytes(part.column("text"))
                sizes = np.diff(offsets)
                which = np.repeat(np.searchsorted(names, part.column("lang").to_numpy(zero_copy_only=False)), sizes)
                letters = _CODES[data] != 32
                seen = byte_trigrams(data, offsets, _CODES, BITS)[letters] + which[letters] * width
                script = script_of_bytes(data).astype(np.int64)
                seen = np.concatenate((seen, script[script > 0] + (1 << BITS) + which[script > 0] * width))
                counts += np.bincount(seen, minlength=n * width).reshape(n, width)
        yield as_parts(counts)

    counts = array_total(docs.mapInArrow(count, PARTS), n * width).reshape(n, width)
    trigrams, scripts = counts[:, :1 << BITS] + 0.5, counts[:, 1 << BITS:]
    weights = np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).astype(np.float32)
    written = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Languages(names, np.ascontiguousarray(weights.T), written.T)


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best sequence of states for each run of rows of ``scores`` (row x
    state); run i has rows first[i] to first[i + 1].  All runs advance together,
    the longest first, so a step is a few array operations."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    states = np.arange(scores.shape[1])
    came = np.zeros(scores.shape, np.uint16)
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(steps):
        at, own = starts[:active[t]] + t, value[:active[t]]
        best = own.argmax(axis=1)
        top = own[np.arange(len(own)), best][:, None] - np.float32(penalty)
        came[at] = np.where(own >= top, states, best[:, None])
        np.maximum(own, top, out=own)
        own += scores[at]
        own -= own.max(axis=1, keepdims=True)  # keeps long sums exact
    path = np.zeros(len(scores), np.int64)
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at = starts[:active[t]] + t
        path[at] = state[:active[t]]
        state[:active[t]] = came[at, path[at]]
    return path


def _word_scores(texts: pa.Array, model: Languages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The script and the scores (word x language) of each word, and the number
    of words of each text."""
    data, offsets = text_bytes(texts)
    starts, _, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint8), np.zeros((0, len(model.names)), np.float32), np.diff(first)
    rows = model.weights[byte_trigrams(data, offsets, _CODES, BITS)]
    rows[_CODES[data] == 32] = 0
    return np.maximum.reduceat(script_of_bytes(data), starts), np.add.reduceat(rows, starts), np.diff(first)


def _label(texts: pa.Array, model: Languages, penalty: float) -> list[pa.Array]:
    """Language, score and spans of each text."""
    n, count = len(texts), len(model.names)
    # Scores take many times the memory of their bytes, so they come in small parts.
    parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20)
    script, scores, counts = map(np.concatenate, zip(*(_word_scores(p.column(0), model) for p in parts)))
    first = np.concatenate(([0], np.cumsum(counts)))
    number = np.arange(len(script)) - np.repeat(first[:-1], counts)
    lettered = script > 0
    # A text whose letters are of no listed script is judged by all its words.
    for i in np.flatnonzero(np.bincount(np.repeat(np.arange(n), counts)[lettered], minlength=n) == 0):
        if any(c.isalpha() for c in texts[int(i)].as_py() or ""):
            lettered[first[i]:first[i + 1]] = True
    allowed = model.written[script]
    scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1e4
    owner = np.repeat(np.arange(n), counts)[lettered]
    number, scores = number[lettered], scores[lettered]
    runs = np.searchsorted(owner, np.arange(n + 1))
    path = best_paths(scores, runs, penalty)
    share = np.bincount(owner * count + path, minlength=n * count).reshape(n, count)
    words = np.diff(runs)
    best = share.argmax(axis=1)
    known = (words > 0) & (count > 0)
    names = np.array([*model.names, "und"], object)
    begins = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])))[:len(path)])
    last = np.append(begins[1:], len(path)) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(names[path[begins]], pa.string()), pa.array(number[begins], pa.int32()),
         pa.array(number[last] if len(begins) else [], pa.int32())], ["lang", "first_word", "last_word"])
    bounds = np.searchsorted(begins, runs).astype(np.int32)
    return [pa.array(np.where(known, names[best], "und"), pa.string()),
            pa.array(share[np.arange(n), best] / np.maximum(words, 1)), pa.ListArray.from_arrays(bounds, spans)]


def identify(docs: DataFrame, model: Languages, penalty: float = 8.0) -> DataFrame:
    """``docs`` with lang_pred, score and spans, from the column text alone.

    spans lists the stretches of one language, with its first and last word
    (words are cut at white space and counted from 0; those without letters
    are in no span of their own).  lang_pred is the language of most words (ties:
    the first by name) and score its share of them.  A null text, one without
    letters, or a model without languages gives ``und``, 0 and no spans.  Repeated
    rows are labelled alike, very long texts as a whole.  Columns of these names are
    replaced.  ``penalty`` is what a switch costs, in natural-log units.
    """
    given = docs.drop("lang_pred", "score", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # grows with the languages only

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 6 << 20):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(_label(part.column("text"), shared.value, penalty) if shared.value.names
                                      else _nothing(part.num_rows))],
                    [*part.schema.names, "lang_pred", "score", "spans"])

    spans = "array<struct<lang: string, first_word: int, last_word: int>>"
    schema = given.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                          F.lit(None).cast(spans).alias("spans")).schema
    return given.mapInArrow(run, schema)


def _nothing(n: int) -> list[pa.Array]:
    spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
    return [pa.array(["und"] * n), pa.array([0.0] * n), pa.array([[]] * n, spans)]
