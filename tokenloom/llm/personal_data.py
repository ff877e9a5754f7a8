"""Personal data in texts: mail and network addresses, card and phone numbers.

Stated patterns find what has the usual form.  A linear-chain conditional random
field over word shapes adds what they miss, such as numbers that follow each other
or have no country code.  It learns from a small labelled table and reads the
surroundings of every digit and at-sign; Viterbi's algorithm finds the best labels of
many such stretches at once.  Card numbers need a right check digit either way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.llm.hashing import slices

KINDS = ("email", "ip", "card", "phone")
#: How many digits a number of each kind has.
DIGITS = {"email": (0, 1000), "ip": (1, 39), "card": (13, 19), "phone": (7, 15)}
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match never starts inside a run of digits, so long runs are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
AT = re.compile(r"@|[(\[]at[)\]]")
SEED = re.compile(rf"[0-9]|{AT.pattern}")
#: Characters that the model sees on either side of a digit or at-sign.
CONTEXT = 48
#: Weights of each kind of feature; labelled texts to learn from at most.
BUCKETS, EXAMPLES_AT_MOST = 1 << 12, 5000
REACH = range(-3, 4)
#: O, then the first and the further tokens of each kind.
LABELS = 1 + 2 * len(KINDS)

#: Made-up lines in which {kind|...} marks personal data.
LINES = """
Write to {email|anna.berg@example.org} before noon.
Mail {email|j_smith42@mail.example.com}, or ask the desk.
Contact: {email|sales (at) example.com} for offers
reach me under {email|tom [at] example [dot] net} any time
{email|info@example}
send it to {email|maria.lopez @ example.es} please
or {email|k.meier(at)example.de}, said the note.
the team {email|ops [at] example.com} knows
then {email|paul.h (at) example.com} wrote
ask {email|r.jones [at] example.org} now
The host {ip|192.168.10.24} did not answer.
Login from {ip|10.0.0.7}, port 8080.
seen at {ip|203.0.113.9}:443 twice
the router {ip|fe80:0:0:0:1ff:fe23:4567:890a} is new
from {ip|2001:db8:85a3:8:1319:8a2e:370:7348} it came
Paid with {card|4012888888881881} on Monday.
the {card|4111111111111111} thing
und {card|3782 822463 10005} der
Card {card|5500 0055 5555 5559} was refused.
la {card|6011-1111-1111-1117} de
card {card|4111.1111.1111.1111} too
NUMBER {card|5105105105105100}!! AND
numbers {card|4111111111111111}, {card|4012888888881881}.
both {card|4012888888881881} {card|5105105105105100} were used
{card|5500005555555559} {card|6011111111111117} das
que {card|5105105105105100} {card|4111111111111111} {card|5500005555555559} la
en {card|6011111111111117} {card|4012888888881881}
it says {card|4222222222222220}$$$ there
on {phone|+1 (017) 555-0113} {card|4111111111111111} and
Call {phone|+44 20 7946 0958} after six.
Phone {phone|+1 (017) 555-7713} or write.
Ask at {phone|(030) 555-0142} today.
my number is {phone|555-010-4477}, call me
tel. {phone|0171 5550123} abends
Telefon: {phone|030 / 555 01 23}
ring {phone|020 7946 0018} then
appelez le {phone|01 55 50 12 34} demain
llame al {phone|(91) 555 01 23}.
Fax {phone|1-800-555-0199} works too
mobile {phone|07700 900123}
""".strip().splitlines()
#: Made-up lines with numbers and signs that are nobody's data.
HARMLESS = """
Licensed under the Apache License, Version 2.0.
the GNU General Public License, version 3.
Licensed under CC BY-NC 4.0.
Release 10.4.2 fixes bug 18233.
version 1.2.3.4-beta of the tool
Born on 1987-06-21 in Rome.
from 12.05.2021 to 14.05.2021
On 3/14/2022 at 12:30 we met.
It cost $1,299.00 in 2019.
about 10 000 000 people, 25 % of all
1 2 3 4 5 6 7 8 9 10 11 12
1, 2, 3, 4, 5, 6, 7, 8
x = 3.14159265358979 + 2
ISBN 978-3-16-148410-0 is the book
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" then
token = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"!! and
id 550e8400-e29b-41d4-a716-446655440000 is free
commit 9fceb02d0ae598e95dc970b74767f19372d61af8
pages 100-120 and 245-260
Order No. 20231145 was sent.
in 1914-1918 and 1939-1945
room 204, floor 3, 80331 Munich
a 1920x1080 screen with 60 Hz
f(x) = 2x + 3y - 4z
temperatures of 21.5 to 23.0 degrees
@override def run(self): return 0
follow @example on the web
3 apples @ 2 euros each
the score was 3-2 (1-1)
0.0001 0.0002 0.0003
timestamp 1609459200 in the log
line 12: error 404
(1) the first, (2) the second
section 4.2.1.3 of the text
the 2nd of 3 parts; 50/50
array[0] = array[1] + 1
""".strip().splitlines()
MARKED = re.compile(r"\{(\w+)\|([^}]*)\}")


def examples(spark: SparkSession) -> DataFrame:
    """A small labelled table: ``text, spans`` (kind, start, end)."""
    rows = []
    for line in LINES + HARMLESS:
        text, spans, last = "", [], 0
        for mark in MARKED.finditer(line):
            text += line[last:mark.start()]
            spans.append((mark[1], len(text), len(text) + len(mark[2])))
            text, last = text + mark[2], mark.end()
        rows.append((text + line[last:], spans))
    return spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def stated_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what has the usual form, by kind and start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", at + 1)
    for m in ADDRESS.finditer(text):
        first = m[0][:m.start(1) - m.start() - 1]
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in (first, *m.groups())):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    """What a token looks like: digits with their number, letters with their case
    and rough length, or the sign itself."""
    if token.isdecimal():
        return f"{min(len(token), 20)}d{len(token) < 4 and int(token) < 256}"
    if len(token) == 1 and not token.isalnum():
        return token
    case = "x" if token.islower() else "X" if token.isupper() else "Xx"
    return f"{case}{min(len(token), 12) // 3}{any(c.isdecimal() for c in token)}"


@dataclass
class Tagger:
    """``cues`` are the words known by themselves, not by shape alone."""
    cues: frozenset[str]
    weights: np.ndarray  # BUCKETS x LABELS
    steps: np.ndarray    # LABELS x LABELS
    first: np.ndarray    # LABELS

    def codes(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for each token's shape, and the tokens' spans."""
        codes, spans, last = [], [], start
        for m in TOKEN.finditer(text, start, end):
            word = m[0].lower()
            codes.append(crc32(f"{m.start() > last} {word if word in self.cues else _shape(m[0])}".encode()))
            spans.append(m.span())
            last = m.end()
        return np.array(codes, np.int64), np.array(spans, np.int64).reshape(-1, 2)

    def label(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each chain of codes, by Viterbi's algorithm, for
        chains of similar length together."""
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        found: list[np.ndarray] = [np.zeros(0, np.int8)] * len(chains)
        while order:
            some = order[:max(1, 100_000 // max(1, len(chains[order[0]])))]
            order = order[len(some):]
            lengths = np.array([len(chains[i]) for i in some])
            scores = np.zeros((lengths[0], len(some), LABELS), np.float32)
            for n, i in enumerate(some):
                scores[:len(chains[i]), n] = self.weights[features(chains[i])].sum(1)
            back = np.zeros(scores.shape, np.int8)
            best = self.first + scores[0] if lengths[0] else np.zeros((len(some), LABELS))
            for t in range(1, lengths[0]):
                live = int(np.searchsorted(-lengths, -t))  # chains longer than t
                ways = best[:live, :, None] + self.steps
                back[t, :live] = ways.argmax(1)
                best[:live] = ways.max(1) + scores[t, :live]
            label = best.argmax(1)
            paths = np.zeros((lengths[0], len(some)), np.int8)
            for t in range(lengths[0] - 1, -1, -1):
                live = int(np.searchsorted(-lengths, -t))
                paths[t, :live] = label[:live]
                label[:live] = back[t, np.arange(live), label[:live]]
            for n, i in enumerate(some):
                found[i] = paths[:lengths[n], n]
        return found


def features(codes: np.ndarray) -> np.ndarray:
    """Buckets of each token: the shapes around it, alone and in pairs."""
    edge = len(REACH) // 2 + 1
    padded = np.concatenate((np.zeros(edge, np.int64), codes, np.zeros(edge, np.int64)))
    near = {o: padded[edge + o:edge + o + len(codes)] for o in (*REACH, edge)}
    single = [near[o] * 31 + o + 9 for o in REACH]
    pairs = [near[o] * 1009 + near[o + 1] * 9176 + o + 99 for o in REACH[1:-1]]
    mixed = np.array(single + pairs, np.int64).reshape(len(single) + len(pairs), -1).T.astype(np.uint64)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 12)).astype(np.int64)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def learn_spans(labelled: DataFrame, passes: int = 150, most: int = EXAMPLES_AT_MOST) -> Tagger:
    """Fit the random field to ``labelled`` (text, and spans of kind, start, end).

    The table is small: at most ``most`` texts are taken, by a checksum.  Null
    texts, and spans that are null or of an unknown kind, count as none.
    """
    rows = (labelled.where("text is not null").orderBy(F.xxhash64("text"), "text").limit(most)
            .select("text", "spans").collect())
    words: dict[str, int] = {}
    for row in rows:
        for word in {w.lower() for w in TOKEN.findall(row.text) if w.isalpha()}:
            words[word] = words.get(word, 0) + 1
    forbidden = np.zeros((LABELS, LABELS))
    for i in range(2, LABELS, 2):  # further tokens follow their own kind
        forbidden[:, i] = -1e4
        forbidden[i - 1:i + 1, i] = 0
    start = np.where(np.arange(LABELS) % 2 == 0, -1e4, 0.0)
    start[0] = 0
    model = Tagger(frozenset(w for w, n in words.items() if n > 2), np.zeros((BUCKETS, LABELS)), forbidden.copy(), start)
    chains, gold = [], []
    for row in rows:
        codes, spans = model.codes(row.text, 0, len(row.text))
        labels = np.zeros(len(codes), np.int64)
        for span in row.spans or []:
            if span is not None and span.kind in KINDS:
                inside = np.flatnonzero((spans[:, 0] >= span.start) & (spans[:, 1] <= span.end))
                labels[inside] = 2 * KINDS.index(span.kind) + 2
                labels[inside[:1]] -= 1
        if len(codes):
            chains.append(features(codes))
            gold.append(labels)
    if not chains:
        return model
    # All chains as one block, filled up at the end.
    length = max(map(len, chains))
    mask = np.array([np.arange(length) < len(c) for c in chains])
    used = np.zeros((*mask.shape, chains[0].shape[1]), np.int64)
    used[mask] = np.concatenate(chains)
    truth = np.zeros((*mask.shape, LABELS))
    truth[mask] = np.eye(LABELS)[np.concatenate(gold)]
    moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    seen = [np.full_like(model.weights, 1e-2), np.full_like(forbidden, 1e-2)]
    for _ in range(passes):
        scores = model.weights[used].sum(2)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = model.first + scores[:, 0]
        for t in range(1, length):
            new = _sum_exp(ahead[:, t - 1, :, None] + model.steps, 1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None], new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = _sum_exp(model.steps + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(mask[:, t + 1, None], new, 0)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        slope = np.where(mask[..., None], truth - np.exp(ahead + back - total), 0)
        both = ahead[:, :-1, :, None] + model.steps + (scores + back)[:, 1:, None] - total[..., None]
        step = moves - (np.exp(both) * mask[:, 1:, None, None]).sum((0, 1))
        change = np.zeros_like(model.weights)
        np.add.at(change, used[mask], slope[mask][:, None])
        for weights, slopes, squares in ((model.weights, change - 0.02 * model.weights, seen[0]), (model.steps, step, seen[1])):
            squares += slopes ** 2
            weights += 0.2 * slopes / np.sqrt(squares)
        model.steps = np.where(forbidden < 0, forbidden, model.steps)
    return model


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The surroundings of digits and at-signs, cut at white space where there is any."""
    first = last = None
    for m in SEED.finditer(text):
        if first is not None and m.start() - last > 2 * CONTEXT:
            yield _around(text, first, last)
            first = None
        first, last = m.start() if first is None else first, m.end()
    if first is not None:
        yield _around(text, first, last)


def _around(text: str, first: int, last: int) -> tuple[int, int]:
    start, end = max(0, first - CONTEXT), min(len(text), last + CONTEXT)
    start = text.find(" ", start, first) + 1 or start if start else 0
    return start, text.rfind(" ", last, end) if end < len(text) and " " in text[last:end] else end


def _learned_spans(model: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    places = [(n, *model.codes(text, *s)) for n, text in enumerate(texts) for s in _stretches(text)]
    for (n, _, spans), labels in zip(places, model.label([codes for _, codes, _ in places])):
        for i in np.flatnonzero(labels % 2 == 1).tolist():
            j = i + 1
            while j < len(labels) and labels[j] == labels[i] + 1:
                j += 1
            kind, start, end = int(labels[i]) // 2, int(spans[i, 0]), int(spans[j - 1, 1])
            low, high = DIGITS[KINDS[kind]]
            digits = _digits(texts[n][start:end])
            if low <= len(digits) <= high and (KINDS[kind] != "card" or _luhn(digits)) \
                    and (KINDS[kind] != "email" or AT.search(texts[n], start, end)):
                found[n].append((kind, start, end))
    return found


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (code points, end exclusive) and
    stated (found by a pattern, not by the model alone), by kind and start.

    Stated spans always stay; the model's are added where they overlap none of
    them.  Null and empty texts have no spans.  All rows stay, repeated ones too,
    and so do other columns, except one named spans.
    """
    given = docs.drop("spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x LABELS weights
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("stated", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = []
                for text, learned in zip(texts, _learned_spans(model, texts)):
                    stated = stated_spans(text)
                    taken = sorted((s, e) for _, s, e in stated)
                    ends = np.maximum.accumulate([e for _, e in taken]) if taken else np.zeros(0)
                    starts = [s for s, _ in taken]
                    new = []
                    for kind, s, e in learned:
                        before = int(np.searchsorted(starts, e))  # stated spans that start before e
                        if not before or ends[before - 1] <= s:
                            new.append((kind, s, e, False))
                    rows.append([{"kind": KINDS[k], "start": s, "end": e, "stated": by}
                                 for k, s, e, by in sorted([(*x, True) for x in stated] + new)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(span))], [*part.schema.names, "spans"])
    kind = "array<struct<kind:string,start:int,end:int,stated:boolean>>"
    return given.mapInArrow(run, given.withColumn("spans", F.lit(None).cast(kind)).schema)
