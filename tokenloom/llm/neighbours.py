"""Approximate nearest neighbours with learned partitions.

A sample's neighbour graph is cut into parts of equal size with few neighbours
apart.  A small network learns which part a vector belongs to.  Every vector is
filed under its most likely part; a query looks through its several most likely
ones and compares all vectors there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.llm.tables import runs, stored

#: Vectors, and queries, that one task compares at a time.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the edges from each vector to its ``k`` nearest, both ways."""
    k = min(k, len(vectors) - 1)
    near = []
    for i in range(0, len(vectors), 1024):
        score = vectors[i:i + 1024] @ vectors.T
        score[np.arange(len(score)), i + np.arange(len(score))] = -np.inf
        near.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    ends, starts = np.concatenate(near).ravel(), np.repeat(np.arange(len(vectors)), k)
    return np.concatenate((starts, ends)), np.concatenate((ends, starts))


def cut_graph(a: np.ndarray, b: np.ndarray, n: int, parts: int, random: np.random.Generator) -> np.ndarray:
    """Part of each of ``n`` nodes: halves of halves, whose sizes differ by one
    at most.  A half is one side of the graph's slowest-mixing direction; then
    pairs of nodes change sides while that keeps more edges whole."""
    if parts == 1 or n < 2:
        return np.zeros(n, np.int64)
    degree = np.maximum(np.bincount(a, minlength=n), 1)
    side = random.standard_normal(n)
    for _ in range(60):
        side -= (side * degree).sum() / degree.sum()
        side = (side + np.bincount(a, side[b], n) / degree) / 2
        side /= np.abs(side).max() or 1
    right = np.zeros(n, bool)
    right[np.argsort(side, kind="stable")[n // 2:]] = True
    for _ in range(10):
        away = np.bincount(a, right[a] != right[b], n)
        gain = 2 * away - np.bincount(a, minlength=n)
        left, other = (x[np.argsort(-gain[x], kind="stable")] for x in (np.flatnonzero(~right), np.flatnonzero(right)))
        better = gain[left[:len(other)]] + gain[other[:len(left)]] > 0
        swaps = int(better.sum()) // 2
        if not swaps:
            break
        right[left[:swaps]], right[other[:swaps]] = True, False
    part = np.zeros(n, np.int64)
    for flag, base, count in ((False, 0, parts // 2), (True, parts // 2, parts - parts // 2)):
        own = np.flatnonzero(right == flag)
        place = np.full(n, -1)
        place[own] = np.arange(len(own))
        inner = (place[a] >= 0) & (place[b] >= 0)
        part[own] = base + cut_graph(place[a[inner]], place[b[inner]], len(own), count, random)
    return part


@dataclass
class Router:
    """A network with one hidden layer: how likely each part is for a vector."""

    scale: float
    layers: list[np.ndarray]

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(vectors * self.scale @ w1 + b1, 0) @ w2 + b2


def train_router(vectors: np.ndarray, wanted: np.ndarray, hidden: int, random: np.random.Generator,
                 epochs: int = 40) -> Router:
    """Fit the shares ``wanted`` (vector x part) by stochastic gradient descent
    with momentum and step sizes adapted to each weight."""
    n, size, parts = *vectors.shape, wanted.shape[1]
    scale = size**0.5 / (np.linalg.norm(vectors, axis=1).mean() or 1)
    layers = [random.standard_normal((size, hidden)) * (2 / size)**0.5, np.zeros(hidden),
              random.standard_normal((hidden, parts)) * hidden**-0.5, np.zeros(parts)]
    speed, power = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(n)
        for i in range(0, n, 256):
            x, y = vectors[order[i:i + 256]] * scale, wanted[order[i:i + 256]]
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            odds = inner @ layers[2] + layers[3]
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - y) / len(x)
            back = error @ layers[2].T * (inner > 0)
            step += 1
            for w, v, p, g in zip(layers, speed, power, (x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                v += 0.1 * (g - v)
                p += 0.01 * (g * g - p)
                w -= 0.003 * (1 - epoch / epochs) * (v / (1 - 0.9**step)) / ((p / (1 - 0.99**step))**0.5 + 1e-9)
    return Router(scale, layers)


def probes_needed(router: Router, vectors: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """How many parts a query must look through to find ``recall`` of its ``k``
    nearest ``vectors``, on average over the queries."""
    home = router.odds(vectors).argmax(axis=1)
    places = np.argsort(np.argsort(-router.odds(queries), axis=1, kind="stable"), axis=1)
    k = min(k, len(vectors))
    near = np.argpartition(-(queries @ vectors.T), k - 1, axis=1)[:, :k]
    depth = np.take_along_axis(places, home[near], axis=1)
    return int(np.searchsorted(np.cumsum(np.bincount(depth.ravel())) / depth.size, recall)) + 1


def learn_router(vectors: DataFrame, parts: int, sample: int, k: int, recall: float, seed: int = 1) -> tuple[Router, int] | None:
    """A router and the number of parts to look through, learned from the
    ``sample`` vectors with the smallest hash of vec_id; None without vectors.
    An eighth of them only serves to measure.  The driver holds the sample only.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    if not rows:
        return None
    data, random = np.array([r.vector for r in rows], np.float64), np.random.default_rng(seed)
    if len(data) < 8 * parts:
        return train_router(data, np.full((len(data), parts), 1 / parts), 8, random, 1), parts
    asked, data = data[:len(data) // 8], data[len(data) // 8:]
    a, b = neighbour_graph(data, 10)
    part = cut_graph(a, b, len(data), parts, random)
    # A vector's wanted shares are those of its neighbours' parts and its own.
    wanted = np.bincount(a * parts + part[b], minlength=len(data) * parts).reshape(len(data), parts)
    wanted = wanted / np.maximum(wanted.sum(axis=1, keepdims=True), 1) + np.eye(parts)[part]
    router = train_router(data, wanted / wanted.sum(axis=1, keepdims=True), 128, random)
    return router, min(parts, probes_needed(router, data, asked, k, recall))


def _route(rows: DataFrame, router: Router, parts: int) -> DataFrame:
    """vec_id, vector and part: a row for each of the ``parts`` likeliest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            likely = np.argsort(-router.odds(vectors), axis=1, kind="stable")[:, :parts]
            again = pa.array(np.repeat(np.arange(batch.num_rows), likely.shape[1]))
            yield pa.RecordBatch.from_arrays([*(c.take(again) for c in batch.columns), pa.array(likely.ravel())],
                                             ["vec_id", "vector", "part"])
    return rows.mapInArrow(run, "vec_id long, vector array<double>, part long")


def _nearest(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            group = group.combine_chunks()
            ids, asks = group.column("vec_id").to_numpy(), group.column("asks").to_numpy()
            vectors = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            own, filed = vectors[~asks], ids[~asks]
            found = []
            for i in range(0, int(asks.sum()) if len(own) else 0, 256):
                queries, names = vectors[asks][i:i + 256], ids[asks][i:i + 256]
                scores = queries @ own.T
                least = -np.partition(-scores, min(k, len(own) - 1), axis=1)[:, min(k, len(own) - 1)]
                for query, name, score, bound in zip(queries, names, scores, least):
                    # Summed in one way for all, so that equal vectors have equal scores.
                    near = np.flatnonzero((score >= bound - 1e-9 * max(1, abs(bound))) & (filed != name))
                    exact = (own[near] * query).sum(axis=1)
                    best = np.lexsort((filed[near], -exact))[:k]
                    found.append((np.full(len(best), name), filed[near][best], exact[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])
    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 32, recall: float = 0.95,
           sample: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables need vec_id (unique) and embedding; other columns are ignored.
    A query isn't its own neighbour.  Vectors that are null, zero, or hold
    nulls or numbers that aren't finite take no part, nor do those of another
    length than most.  Returns query_id, rank (from 1), vec_id and score, the
    nearest first and ties by vec_id.

    Each query looks through as many of the ``parts`` as find the share
    ``recall`` of the true neighbours in a sample: few where vectors form
    clusters, most where they lie evenly.  All parts are searched where there
    are fewer than 8 vectors for each.

    A part's vectors and queries are compared in blocks, each pair of blocks a
    task of its own, so a crowded part takes more tasks, not larger ones.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))

    vectors, queries = clean(vectors), clean(queries)
    common = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    vectors, queries = (x.where(F.size("vector") == length) for x in (vectors, queries))
    learned = learn_router(vectors, parts, sample, k, recall)
    if learned is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    router, probes = learned
    filed = stored(_route(vectors, router, 1), "filed-vectors")
    asked = stored(_route(queries, router, probes), "routed-queries")
    blocks = {side: [1] * parts for side in ("filed", "asked")}
    for side, rows in (("filed", filed), ("asked", asked)):
        for row in rows.groupBy("part").count().collect():  # one row for each part
            blocks[side][row.part] = -(-row["count"] // BLOCK)

    def tasks(rows: DataFrame, own: str, other: str) -> DataFrame:
        of = lambda side: F.element_at(F.array(*map(F.lit, blocks[side])), F.col("part").cast("int") + 1)
        mine = F.pmod(F.xxhash64("vec_id"), of(own))
        each = F.transform(F.sequence(F.lit(0), of(other) - 1), lambda i: F.struct(
            (mine if own == "filed" else i).cast("long").alias("a"), (i if own == "filed" else mine).cast("long").alias("b")))
        return rows.withColumn("pair", F.explode(each)).select(
            F.xxhash64("part", "pair.a", "pair.b").alias("task"), "vec_id", "vector", F.lit(own == "asked").alias("asks"))

    near = (tasks(filed, "filed", "asked").union(tasks(asked, "asked", "filed"))
            .repartition("task").sortWithinPartitions("task")
            .mapInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
