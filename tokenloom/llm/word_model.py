"""A hashed maximum-entropy language model over words.

The probability of a word is that of its class, given the words before, times
that of the word within the class.  Classes are learned: word endings that have
the same neighbours go together.  Across classes, a softmax adds up the weights
of what came before: the last word, the classes of the last two (n-gram), and
that of the word before the last alone (skip).  Words are hashed in these
features.

Within a class, a tree of two-way choices leads to the word.  Each choice starts
from the counts on both sides and adds the weights of the last word, the last
two words and the word before the last, each hashed together with the choice.

One pass counts words, another how often each class follows each context.  The
softmax is trained on that table: in each round the tasks compute the gradient of
their rows, and the sum moves the weights.  The choices are trained on the texts
themselves: each task takes many small steps, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.hashing import U64, mix, ranges, slices, span_hashes, text_bytes, word_spans
from tokenloom.llm.sums import PARTS, array_total, as_parts
from tokenloom.llm.tables import stored

END = U64(0x5851F42D4C957F2D)  # stands for the end of a text
ENDINGS = 1024  # groups of words by a hash of their last three bytes
SIDES = 256  # columns in which an ending's neighbours are counted
CLASSES = 32
WORDS = 512  # values of the last word in a context: its class and some bits of its hash
ROWS = WORDS + CLASSES * CLASSES + CLASSES  # of weights: last word, last two classes, skip
START = 0  # class before a text's first word
SLOT_BITS = 16, 22  # least and most, of the number of a weight within classes
FEATURES = 3  # weights that each choice within a class adds up
PRIOR = np.float32(2)  # how firmly such a weight stays at 0 without evidence
PART = 1 << 20  # bytes of text at a time; their words take many times that


class WordTable:
    """Numbers of known word hashes, by open addressing on arrays."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, U64(0))
        bits = max(4, int(2 * len(words) + 1).bit_length())
        self.shift, self.last = U64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, len(words), np.int32)
        left = np.arange(len(words), dtype=np.int32)
        at = (words >> self.shift).astype(np.int64)
        while len(left):
            free = self.slots[at] == len(words)
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & self.last

    def find(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, or the table's size for one it doesn't know."""
        at = (words >> self.shift).astype(np.int64)
        out = self.slots[at]
        none = len(self.words) - 1
        open_ = np.flatnonzero((self.words[out] != words) & (out != none))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.last
            out[open_] = self.slots[at[open_]]
            open_ = open_[(self.words[out[open_]] != words[open_]) & (out[open_] != none)]
        return out


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text and an end, the group of each by its ending, and
    where each text's begin."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    last = np.zeros(len(starts), U64)
    for i in (1, 2, 3):
        last = last * U64(256) + np.where(ends - starts >= i, data[np.maximum(ends - i, 0)] | 32, 0).astype(U64)
    groups = (mix(last, 8) % U64(ENDINGS - 1)).astype(np.int64)  # the last group is that of the end
    return (np.insert(span_hashes(data, starts, ends), first[1:], END), np.insert(groups, first[1:], ENDINGS - 1),
            first + np.arange(len(first)))


def merge_counts(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up the counts, in the last column, of rows with equal first columns."""
    columns = [np.concatenate(c) for c in zip(*held)]
    order = np.argsort(columns[0], kind="stable")
    keys = columns[0][order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return *(c[order][first] for c in columns[:-1]), np.add.reduceat(columns[-1][order], first)


def count_words(docs: DataFrame) -> DataFrame:
    """Rows of word (its hash), its ending's group and n, from parts of the
    corpus; and for each task a row with sides, the neighbours of each group."""
    def rows(words: np.ndarray, groups: np.ndarray, counts: np.ndarray, sides: bytes | None = None) -> pa.RecordBatch:
        more = [None] * len(words) if sides is None else [sides]
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(groups), pa.array(counts), pa.array(more, pa.binary())],
            ["word", "ending", "n", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        sides = np.zeros(ENDINGS * SIDES, np.float32)
        for batch in batches:
            for part in slices(batch, "text", PART):
                words, groups, _ = tokens(part.column("text"))
                own, first, counts = np.unique(words, return_index=True, return_counts=True)
                held.append((own, groups[first], counts))
                pairs = np.concatenate((groups[1:] * SIDES + groups[:-1] % SIDES, groups[:-1] * SIDES + groups[1:] % SIDES))
                sides += np.bincount(pairs, minlength=len(sides))
                if sum(len(x[0]) for x in held) > 800_000:
                    held = [merge_counts(held)]
                    if len(held[0][0]) > 400_000:
                        yield rows(*held.pop())
        if held:
            yield rows(*merge_counts(held))
        yield rows(np.zeros(1, U64), np.zeros(1, np.int64), np.zeros(1, np.int64), sides.tobytes())

    return docs.select("text").mapInArrow(run, "word long, ending long, n long, part binary")


def learn_classes(sides: np.ndarray, rounds: int = 30, seed: int = 1) -> np.ndarray:
    """The class of each group of endings: k-means over the main directions in
    which the groups' neighbours differ, each group weighing as its words."""
    weight = sides.sum(axis=1)
    shape = np.sqrt(sides / np.maximum(weight, 1)[:, None])
    shape -= weight @ shape / max(weight.sum(), 1)
    main = np.linalg.svd(shape * np.sqrt(weight)[:, None], full_matrices=False)[2][:8]
    at, random = shape @ main.T, np.random.default_rng(seed)
    centre = at[:1]
    while len(centre) < CLASSES:  # far points first
        far = ((at[:, None] - centre) ** 2).sum(axis=2).min(axis=1) * weight + 1e-9
        centre = np.vstack((centre, at[random.choice(len(at), p=far / far.sum())]))
    for _ in range(rounds):
        near = ((at[:, None] - centre) ** 2).sum(axis=2).argmin(axis=1)
        mass = np.bincount(near, weight, CLASSES)
        for d in range(at.shape[1]):
            centre[:, d] = np.where(mass > 0, np.bincount(near, weight * at[:, d], CLASSES) / np.maximum(mass, 1), centre[:, d])
    return near


def contexts(words: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token, what came before it as one number: the last word (class
    and hash) and the class of the word before."""
    back = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    bits = (words >> U64(60)).astype(np.int64) % (WORDS // CLASSES)
    last = np.where(back >= 1, np.roll(kinds * (WORDS // CLASSES) + bits, 1), START)
    return last * CLASSES + np.where(back >= 2, np.roll(kinds, 2), START)


def log_odds(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log probability of each class after each context."""
    last, skipped = context // CLASSES, context % CLASSES
    pair = last // (WORDS // CLASSES) * CLASSES + skipped
    odds = weights[last] + weights[WORDS + pair] + weights[WORDS + CLASSES * CLASSES + skipped]
    odds -= odds.max(axis=1, keepdims=True)
    odds -= np.log(np.exp(odds).sum(axis=1, keepdims=True))
    return odds


def gradient(weights: np.ndarray, context: np.ndarray, kind: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Of the log probability of n tokens of a class after a context, for all
    rows; a last row has the log probability itself."""
    seen, own = np.unique(context, return_inverse=True)
    counts = np.bincount(own * CLASSES + kind, n, len(seen) * CLASSES).reshape(-1, CLASSES)
    odds = log_odds(weights, seen)
    slope = counts - counts.sum(axis=1, keepdims=True) * np.exp(odds)
    last, skipped = seen // CLASSES, seen % CLASSES
    out = np.zeros((ROWS + 1, CLASSES))
    for rows in (last, WORDS + last // (WORDS // CLASSES) * CLASSES + skipped, WORDS + CLASSES * CLASSES + skipped):
        np.add.at(out, rows, slope)
    out[ROWS, 0] = (counts * odds).sum()
    return out


def count_contexts(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """How often a token of each class follows each context: context, kind, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORDS * CLASSES * CLASSES, np.int64)
        for batch in batches:
            for part in slices(batch, "text", PART):
                words, groups, first = tokens(part.column("text"))
                kinds = classes[groups]
                counts += np.bincount(contexts(words, kinds, first) * CLASSES + kinds, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at // CLASSES), pa.array(at % CLASSES), pa.array(counts[at])],
                                         ["context", "kind", "n"])

    return (docs.select("text").mapInArrow(run, "context long, kind long, n long")
            .groupBy("context", "kind").agg(F.sum("n").alias("n")))


def ascend(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rounds: int = 12, rate: float = 0.3) -> np.ndarray:
    """Weights after gradient steps from ``start``; ``slope`` gives the gradient."""
    weights, speed, power = start, np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        now = slope(weights)
        speed = 0.8 * speed + 0.2 * now
        power = 0.9 * power + 0.1 * now**2
        weights = weights + rate * (speed / (1 - 0.8**i)) / (np.sqrt(power / (1 - 0.9**i)) + 5)
    return weights


def train(counts: DataFrame) -> np.ndarray:
    """Weights of the softmax over classes, by gradient steps over all rows."""
    def slope(weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((gradient(weights, *(c.to_numpy() for c in b.columns)) for b in batches), np.zeros((ROWS + 1, CLASSES)))
            yield as_parts(total)

        return array_total(counts.mapInArrow(run, PARTS), (ROWS + 1) * CLASSES).reshape(-1, CLASSES)[:ROWS]

    return ascend(slope, np.zeros((ROWS, CLASSES)))


class WordTree:
    """For each class a tree of choices with its words as leaves; frequent words
    are few choices away (Huffman's tree)."""

    def __init__(self, mass: np.ndarray, kinds: np.ndarray):
        size = len(mass)
        up, side, self.odds = np.full(2 * size, -1, np.int32), np.zeros(2 * size, np.int32), np.zeros(2 * size, np.float32)
        free = size
        for kind in range(CLASSES):
            own = np.flatnonzero(kinds == kind)
            heap = list(zip(mass[own].tolist(), own.tolist()))
            heapify(heap)
            while len(heap) > 1:
                (less, a), (more, b) = heappop(heap), heappop(heap)
                up[a] = up[b] = free
                side[b], self.odds[free] = 1, np.log(more / less)
                heappush(heap, (less + more, free))
                free += 1
        leaf = at = np.arange(size, dtype=np.int32)
        leaves, turns = [], []
        while len(leaf):
            inner = up[at] >= 0
            leaf, at = leaf[inner], at[inner]
            leaves.append(leaf)
            turns.append(up[at] * 2 + side[at])
            at = up[at]
        self.count = sum(np.bincount(x, minlength=size) for x in leaves)
        self.first = np.cumsum(self.count) - self.count
        self.turns = np.empty(self.count.sum(), np.int32)
        for depth, (leaf, turn) in enumerate(zip(leaves, turns)):
            self.turns[self.first[leaf] + depth] = turn

    def choices(self, weights: np.ndarray, last: np.ndarray, before: np.ndarray, leaf: np.ndarray) -> tuple:
        """All choices on the way to each leaf: the row they belong to, whether
        they go to the second side, the log odds of that, and their weights' numbers."""
        count = self.count[leaf]
        row = np.repeat(np.arange(len(leaf)), count)
        turns = self.turns[ranges(self.first[leaf], count)]
        node = turns >> 1
        salt = node.astype(U64) * U64(0x9E3779B97F4A7C15)
        last, before = last.view(np.uint32).astype(U64), before.view(np.uint32).astype(U64)
        shift = U64(65 - len(weights).bit_length())
        seen = mix(last, 1), mix(last << U64(32) | before, 2), mix(before, 3)
        slots = [(((x[row] ^ salt) * U64(0xD6E8FEB86659FD93)) >> shift).astype(np.int64) for x in seen]
        return row, turns & 1, self.odds[node] + sum(weights[x] for x in slots), slots

    def log_chance(self, weights: np.ndarray, last: np.ndarray, before: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Log probability of each leaf within its class, after two words."""
        row, side, odds, _ = self.choices(weights, last, before, leaf)
        return -np.bincount(row, np.logaddexp(0, np.where(side, -odds, odds)), len(leaf))


def words_before(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Short hashes of the last word before each token and of the one before
    that; 0 where the text has none."""
    back = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    short = (words >> U64(32)).astype(np.uint32).view(np.int32)
    return [np.where(back >= i, np.roll(short, i), np.int32(0)) for i in (1, 2)]


def leaves_of(number: np.ndarray, kinds: np.ndarray, size: int) -> np.ndarray:
    """The leaf of each token: its number in the table of ``size`` words, or that
    of all other words of its class."""
    return np.where(number == size, size + kinds, number).astype(np.int32)


def train_words(docs: DataFrame, classes: np.ndarray, table: WordTable, tree: WordTree, total: int) -> np.ndarray:
    """Weights of the choices within classes, learned from all texts, which hold
    ``total`` tokens.  Their number, a power of two, follows that of the tokens.

    Every task takes small steps over its own texts.  A weight moves by its slope
    over what is known of it so far (how much the choices with it could have gone
    either way).  The weights of all tasks are then averaged, each by what its task
    knows of it.  A second pass from there changes next to nothing.
    """
    size = 1 << min(max((total // 10).bit_length(), SLOT_BITS[0]), SLOT_BITS[1])
    docs = docs.select("text").coalesce(total // (2 * size) + 1)  # each task sends all weights, so it should have many tokens
    step = min(max(total // 64, 1 << 10), 1 << 19)
    chunk = min(step, 1 << 14)
    fixed = docs.sparkSession.sparkContext.broadcast((classes, table, tree))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, table, tree = fixed.value
        weights, known = np.zeros(size, np.float32), np.full(size, PRIOR)
        news, waiting = np.zeros(size, np.complex64), 0  # slope and certainty side by side

        def move() -> None:
            np.add(known, news.imag, out=known)
            np.add(weights, news.real / known, out=weights)
            news.fill(0)

        for batch in batches:
            for part in slices(batch, "text", PART):
                words, groups, first = tokens(part.column("text"))
                last, before = words_before(words, first)
                leaf = leaves_of(table.find(words), classes[groups], len(table.words) - 1)
                for i in range(0, len(words), chunk):
                    at = slice(i, i + chunk)
                    _, side, odds, slots = tree.choices(weights, last[at], before[at], leaf[at])
                    chance = 1 / (1 + np.exp(-odds))
                    new = np.empty(len(odds), np.complex64)
                    new.real, new.imag = side - chance, FEATURES * chance * (1 - chance)
                    for x in slots:
                        np.add.at(news, x, new)
                    waiting += len(leaf[at])
                    if waiting >= step:
                        move()
                        waiting = 0
        move()
        del news
        yield as_parts(np.concatenate((weights * known, known - PRIOR)))

    sums = array_total(docs.mapInArrow(run, PARTS), 2 * size, np.float32)
    return sums[:size] / (sums[size:] + PRIOR)


@dataclass
class WordModel:
    """Weights over classes and within them, the most frequent words with their
    counts, and sums over all words."""

    weights: np.ndarray
    classes: np.ndarray
    tree: WordTree
    choices: np.ndarray  # weights within classes
    rest: np.ndarray  # of each class, for words not in the table: tokens, and a half for each word and one for all unknown
    table: WordTable
    counts: np.ndarray  # of the table's words, and 0 for others
    total: int
    distinct: int


def learn_model(docs: DataFrame, most: int = 1 << 18) -> tuple[WordModel, DataFrame]:
    """The model, and the counts of all words (word, n).  ``most`` words have
    their counts at hand in every task and a leaf of their own; the counts of others
    are joined, and those of a class share a leaf."""
    found = stored(count_words(docs), "word-parts")
    sides = array_total(found.where("part is not null").select(F.lit(0).alias("piece"), "part"), ENDINGS * SIDES, np.float32)
    classes = learn_classes(sides.reshape(ENDINGS, SIDES).astype(np.float64))
    words = stored(found.where("part is null").groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    mass = np.full(CLASSES, 0.5)
    total = distinct = 0
    for row in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[classes[row.ending]] += row.n + 0.5 * row.words
        total, distinct = total + row.n, distinct + row.words
    top = words.orderBy(F.desc("n"), "word").limit(most).select("word", "n", "ending").toArrow()
    weights = train(stored(count_contexts(docs, classes), "contexts"))
    table, own = WordTable(top.column("word").to_numpy().view(U64)), top.column("n").to_numpy() + 0.5
    kinds = classes[top.column("ending").to_numpy()]
    rest = mass - np.bincount(kinds, own, CLASSES)
    tree = WordTree(np.append(own, rest), np.append(kinds, np.arange(CLASSES)))
    choices = train_words(docs, classes, table, tree, total)
    return WordModel(weights, classes, tree, choices, rest, table,
                     np.append(top.column("n").to_numpy(), 0), total, distinct), words.select("word", "n")


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a model learned from ``learn_from``.

    Both need text, ``docs`` also doc_id; other columns are ignored.  Tokens are
    the words (A-Z in lower case) and one end for each text.  Returns doc_id,
    n_tokens, n_known (tokens seen in learning), train_tokens, base_score (log10
    probability from counts alone) and score (log10 probability by the model).
    A null text is empty: it has the end alone.  Repeated rows are scored alike,
    and very long texts as a whole.
    Without texts to learn from, nothing is known and all classes are as likely.
    """
    model, counts = learn_model(learn_from.select(F.col("text").cast("string")))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        log_rest, log_count = np.log10(known.rest), np.log10(known.counts + 0.5)
        log_count[-1] = 0  # the counts of other words come later
        weights = known.weights.astype(np.float32)
        for batch in batches:
            for part in slices(batch, "text", PART):
                words, groups, first = tokens(part.column("text"))
                kinds, number = known.classes[groups], known.table.find(words)
                before, after = contexts(words, kinds, first), np.empty(len(words))
                pair, leaf = words_before(words, first), leaves_of(number, kinds, len(known.counts) - 1)
                for i in range(0, len(words), 8192):
                    at = slice(i, i + 8192)
                    after[at] = log_odds(weights, before[at])[np.arange(len(kinds[at])), kinds[at]]
                    after[at] += known.tree.log_chance(known.choices, pair[0][at], pair[1][at], leaf[at])
                missing = number == len(known.counts) - 1
                base = log_count[number]
                score = after / np.log(10) - np.where(missing, log_rest[kinds], 0)
                bounds = np.concatenate(([0], np.cumsum(missing)))[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.random.default_rng().integers(0, 2**63, part.num_rows)),
                     pa.array(np.diff(first)), pa.array(np.add.reduceat(base, first[:-1])),
                     pa.array(np.add.reduceat(score, first[:-1])), pa.ListArray.from_arrays(bounds, words[missing].view(np.int64))],
                    ["doc_id", "row", "n_tokens", "base", "score", "rest"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = stored(texts.mapInArrow(
        run, "doc_id long, row long, n_tokens long, base double, score double, rest array<long>"), "scored-texts")
    # Words that aren't at hand in the tasks still lack the logarithm of their count.
    seen = F.coalesce("n", F.lit(0))
    rest = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(seen + 0.5)).alias("more"), F.count_if(seen == 0).alias("unknown")))
    more = F.coalesce("more", F.lit(0.0))
    norm = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * norm).alias("base_score"), (F.col("score") + more).alias("score"))
