import numpy as np
import pytest

from tokenloom.llm import neighbours as n


def exact(vectors, queries, k):
    out = {}
    for q in queries:
        near = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)
        out[q] = [i for _, i in near[:k]]
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("block", [4096, 100])
def test_recall_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(n, "BLOCK", block)
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 16))
    data = (centres[r.integers(0, 12, 1500)] + 0.4 * r.normal(size=(1500, 16))).astype(np.float32)
    data[700:900] = data[700]  # one vector many times
    vectors = {i: v.astype(np.float64) for i, v in enumerate(data)}
    df = table(spark, [(i, v.tolist(), "x") for i, v in enumerate(data)])
    got = {}
    for x in n.search(df, df.where("vec_id % 20 = 0"), k=10, parts=16).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(x)
    want = exact(vectors, range(0, 1500, 20), 10)
    assert got.keys() == want.keys()
    assert np.mean([len({x.vec_id for x in got[q]} & set(want[q])) / 10 for q in want]) >= 0.9
    for q, rows in got.items():
        assert [x.rank for x in rows] == list(range(1, 11))
        assert [(-x.score, x.vec_id) for x in rows] == sorted((-x.score, x.vec_id) for x in rows)
        assert all(abs(x.score - (vectors[q] * vectors[x.vec_id]).sum()) < 1e-9 for x in rows)


def test_vectors_that_take_no_part(spark):
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0])]
    good = [(10, [1.0, 0.0]), (11, [0.5, 0.5]), (12, [0.5, 0.5]), (13, [0.0, 1.0])]
    df = table(spark, [(i, v, None) for i, v in odd + good])
    got = n.search(df, df, k=2).orderBy("query_id", "rank").collect()
    assert [(x.query_id, x.vec_id) for x in got] == [(10, 11), (10, 12), (11, 10), (11, 12), (12, 10), (12, 11), (13, 11), (13, 12)]
    assert n.search(df.limit(0), df).collect() == []


def test_parts_are_even():
    r = np.random.default_rng(2)
    a, b = n.neighbour_graph(r.normal(size=(333, 5)), 8)
    assert np.ptp(np.bincount(n.cut_graph(a, b, 333, 8, r), minlength=8)) <= 2
