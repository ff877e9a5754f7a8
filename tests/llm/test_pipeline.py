"""Each stage on made-up documents with odd rows, and all of them in a row."""
import random

import corpus_pipeline as p
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score int"
SYLLABLES = ["ka", "lo", "mi", "tu", "re", "so"]


def sentence(seed, n=40):
    r = random.Random(seed)
    return " ".join("".join(r.choice(SYLLABLES) for _ in range(r.randrange(1, 4))) for _ in range(n))


def bad(seed):
    return " ".join(w.upper() + "!!" for w in sentence(seed).split())


ITEM = sentence(900, 25)
GOOD = [(i, sentence(i), "aa", "web", 1) for i in range(60)]
BAD = [(100 + i, bad(i), "aa", "web", 2) for i in range(60)]
COPY = (200, GOOD[0][1] + " lo", None, None, None)
LEAK = (201, sentence(50, 20) + " " + ITEM + " " + sentence(51, 20), "aa", "web", 3)
ODD = [(300, None, "aa", "web", 1), (301, "", None, "web", 1), (302, " 12 ?", "aa", None, 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [*GOOD, GOOD[1], *BAD, COPY, LEAK, *ODD]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(40)] + [(300, 0), (999, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    items = [(1, ITEM), (2, None), (3, " ")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_one_by_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = sorted(r.doc_id for r in docs.collect())
    gone = {"language": {300, 301, 302}, "near copies": {200}, "benchmark": {201}}
    for name, stage in p.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids = sorted(r.doc_id for r in kept.collect())
        if name == "quality":
            assert set(range(60)) <= set(ids) and not set(range(100, 160)) & set(ids)
        elif name == "near copies":  # bad texts are no copies of good ones, but for their capitals
            assert set(ids) >= {*range(60), 201, 300, 301, 302} and 200 not in ids
        else:
            assert ids == [i for i in everything if i not in gone[name]], name
        assert stage(spark, docs.limit(0), folder).count() == 0
    tokens = {r.doc_id: r for r in p.as_tokens(spark, docs, folder).collect()}
    assert all(r.intact and r.n_tokens == len(r.ids) for r in tokens.values()) and tokens[300].n_tokens == tokens[301].n_tokens == 0


def test_all_stages(spark, folder):
    assert sorted(r.doc_id for r in p.run(spark, folder).collect()) == sorted([*range(60), 1])
