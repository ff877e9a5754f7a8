from collections import Counter

import pytest

from tokenloom.llm import shards


@pytest.mark.parametrize("bin_rows", [65536, 50])
def test_every_shard_has_the_mixture(spark, monkeypatch, bin_rows):
    monkeypatch.setattr(shards, "BIN_ROWS", bin_rows)
    sources = ["big"] * 900 + ["mid"] * 200 + ["small"] * 30 + [None] * 70
    rows = [(i, None if i % 97 == 0 else "text %d é" % (i % 40), s, 7) for i, s in enumerate(sources)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    got = shards.assign_shards(df.repartition(5), 7).collect()
    assert sorted(r.doc_id for r in got) == list(range(1200))
    places = sorted((r.shard, r.slot) for r in got)
    sizes = Counter(s for s, _ in places)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert places == [(s, i) for s in range(7) for i in range(sizes[s])]
    for source, n in Counter(sources).items():
        each = Counter(r.shard for r in got if r.source == source)
        assert all(abs(each[s] - n / 7) <= 2 for s in range(7))
    size = {i: len((t or "").encode()) + 8 for i, t, _, _ in rows}
    assert all(r.size == size[r.doc_id] for r in got)
    again = shards.assign_shards(df.repartition(2), 7).collect()
    assert {r.doc_id: r.shard for r in got} == {r.doc_id: r.shard for r in again}


def test_few_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None)], "doc_id long, text string, source string")
    assert sorted((r.shard, r.slot) for r in shards.assign_shards(df, 5).collect()) == [(0, 0), (1, 0), (3, 0)]
    assert shards.assign_shards(df.limit(0), 5).collect() == []
