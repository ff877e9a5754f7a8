"""A classifier of text quality: averaged vectors of hashed words and character
n-grams, then a softmax over the two labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.hashing import U64, byte_trigrams, group_sums, mix, slices, span_hashes, text_bytes, word_spans

BITS = 16
#: Buckets of words, of word pairs, of byte trigrams, and one for a word that repeats the last.
BUCKETS = (3 << BITS) + 1
_AS_IS = np.arange(256, dtype=np.uint8)
_AS_IS[[9, 10, 11, 12, 13]] = 32


def features(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Three lists of buckets (words, pairs, trigrams) with where each text's
    begin."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    shift = U64(64 - BITS)
    pairs = (mix(words[1:] + mix(words[:-1], 7)) >> shift).astype(np.int64) + (1 << BITS)
    pairs[words[1:] == words[:-1]] = BUCKETS - 1
    inner = np.ones(len(pairs), bool)
    cuts = first[1:-1]
    inner[cuts[(cuts > 0) & (cuts < len(words))] - 1] = False  # the pair would cross into the next text
    before = np.concatenate(([0], np.cumsum(inner)))
    pair_first = before[np.minimum(np.maximum(first, 0), len(pairs))]
    trigrams = byte_trigrams(data, offsets, _AS_IS, BITS).astype(np.int64) + (2 << BITS)
    return [(words >> shift).astype(np.int64), pairs[inner], trigrams], [first, pair_first, offsets]


@dataclass
class QualityModel:
    """What each bucket adds to the log odds of label 1, and their start."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1.  The output layer is linear in the mean of
        the vectors, so each bucket's vector comes down to one number."""
        buckets, offsets = features(texts)
        total = sum(group_sums(self.weights[b], o) for b, o in zip(buckets, offsets))
        count = sum(np.diff(o) for o in offsets)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 3,
          rate: float = 1.0, seed: int = 1) -> QualityModel:
    """Stochastic gradient descent, one text at a time.  ``texts`` has the
    distinct buckets of each text and their shares."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output = np.zeros((size, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps = epochs * len(texts)
    for step in range(steps):
        i = step % len(texts)
        if i == 0:
            order = random.permutation(len(texts))
        buckets, share = texts[order[i]]
        mean = share @ vectors[buckets]
        odds = mean @ output + bias
        odds = np.exp(odds - odds.max())
        error = odds / odds.sum()
        error[labels[order[i]]] -= 1
        error *= rate * (1 - step / steps)
        back = output @ error
        output -= np.outer(mean, error)
        bias -= 0.1 * error
        vectors[buckets] -= len(share) ** 0.5 * share[:, None] * back
    weights = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(weights.astype(np.float64), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    quality) marks with 0 or 1; other labels are left out.

    Uses the ``most`` labels of these texts with the smallest hash of doc_id, so
    that one task can train.  Without labelled texts every score is 0.5.
    """
    chosen = (labels.where("quality in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.col("quality").cast("int"), F.xxhash64("doc_id").alias("at"))
              .orderBy("at", "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .repartition(1).sortWithinPartitions("at", "text").select("text", "quality"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                buckets, offsets = features(part.column("text"))
                for i in range(part.num_rows):
                    own = np.concatenate([b[o[i]:o[i + 1]] for b, o in zip(buckets, offsets)])
                    own, count = np.unique(own, return_counts=True)
                    texts.append((own.astype(np.int32), (count / max(count.sum(), 1)).astype(np.float32)))
                labels += part.column("quality").to_pylist()
        if texts:
            model = train(texts, np.array(labels))
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    found = rows.mapInArrow(fit, "weights binary, bias double").collect()
    if not found:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    return QualityModel(np.frombuffer(found[0].weights, np.float64), found[0].bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with score, the probability that the text is of label 1; null
    and empty texts have that of a text without words.  A column named score is
    replaced."""
    given = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # always of the same size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(part.column("text")))],
                                                 [*part.schema.names, "score"])
    return given.mapInArrow(run, given.withColumn("score", F.lit(0.0)).schema)
