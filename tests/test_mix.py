"""Mixing: the admission and order rules, on a hand-made fixture and on the
test tables."""

import os
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from tokenloom.operators import mix as M
from tokenloom.plans import corpus as Q

SPEC = M.MixSpec((
    M.DomainSpec("math", 0, "math_docs", 0.4, 4),
    M.DomainSpec("code", 1, "code_files", 0.4, 4, min_chars=20, strata=("a", "b", "c")),
    M.DomainSpec("english", 2, "web_docs", 0.2, 2, min_score=3.0),
))


def fixture_docs(spark):
    rows = []
    seq = 0

    def add(name, domain, stratum, rank, size, score=None):
        nonlocal seq
        rows.append((name, domain, stratum, rank, seq, score, "x" * size))
        seq += 1

    for i, size in enumerate([20, 20, 20, 20, 15, 10, 5]):
        add(f"m{i}", "math", "math", 0, size)
    for i in range(3):
        add(f"a{i}", "code", "a", 0, 30)
    for i, size in enumerate([19, 20, 20, 20]):
        add(f"b{i}", "code", "b", 1, size)
    add("c0", "code", "c", 2, 25)
    for i, (size, score) in enumerate([(10, 2.9), (20, 3.0), (10, None), (20, 4.0), (10, 5.0), (10, 5.0)]):
        add(f"e{i}", "english", "english", 0, size, score)
    df = spark.createDataFrame(rows, "id string, domain string, stratum string, stratum_rank int, seq long, "
                                     "score double, text string")
    keep = (((F.col("domain") != "code") | (F.length("text") >= 20))
            & ((F.col("domain") != "english") | (F.col("score") >= 3.0)))
    return df.filter(keep).withColumn("n_bytes", F.octet_length("text").cast("long"))


def test_fixture_order(spark):
    docs = fixture_docs(spark)
    names = docs.select("domain", "seq", "id")
    mixed = M.mix_corpus(docs.drop("id"), SPEC, 250).join(names, ["domain", "seq"]).orderBy("slot").collect()
    assert [r["id"] for r in mixed] == ["m0", "m1", "m2", "m3", "a0", "a1", "b1", "b2", "e1", "e3", "m4", "e4"]
    assert [r["slot"] for r in mixed] == list(range(11)) + [18]
    assert sum(r["n_bytes"] for r in mixed) == 245


def test_fixture_soft_prefix_keeps_crossing_row(spark):
    docs = fixture_docs(spark).filter(F.col("domain") == "math")
    names = docs.select("seq", "id")
    kept = M.soft_prefix(docs.drop("id"), {"math": 100}).join(names, "seq").collect()
    assert sorted(r["id"] for r in kept) == ["m0", "m1", "m2", "m3", "m4", "m5"]


def test_fixture_small_buckets_same_result(spark):
    docs = fixture_docs(spark).drop("id")
    a = M.mix_corpus(docs, SPEC, 250).collect()
    b = M.mix_corpus(docs.repartition(7), SPEC, 250, partitions=9).collect()
    assert sorted(a) == sorted(b)


def expected_mix(docs, spec, total):
    """The rules as stated: running sums of each group, then the slot formula."""
    targets, slots = spec.targets(total), []
    cycle = sum(d.weight for d in spec.domains)
    offset = 0
    for d in spec.domains:
        rows = sorted((r["stratum_rank"], r["seq"], r["n_bytes"]) for r in docs if r["domain"] == d.domain)
        if d.strata:
            quota, open_rows, before = targets[d.domain] // len(d.strata), [], 0
            for _, group in groupby(rows, key=lambda r: r[0]):
                group = list(group)
                sums = [0, *accumulate(r[2] for r in group)]
                part = [r for r, used in zip(group, sums) if used < quota] if before < targets[d.domain] else []
                open_rows += part
                before += sum(r[2] for r in part)
            rows = open_rows
        sums = accumulate(r[2] for r in rows)
        kept = [r for r, used in zip(rows, sums) if used <= targets[d.domain]]
        slots += [(k // d.weight * cycle + offset + k % d.weight, d.domain, r[1]) for k, r in enumerate(kept)]
        offset += d.weight
    return [(domain, seq) for _, domain, seq in sorted(slots)]


def test_mix_follows_the_stated_rules(spark, data_root):
    for scale in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, scale)
        spec = Q.load_spec(spark, data_dir)
        total = Q.total_bytes(spark, data_dir, spec)
        docs = [r.asDict() for r in Q.union_sources(spark, data_dir, spec)
                .select("domain", "stratum_rank", "seq", "n_bytes").collect()]
        got = [(r["domain"], r["seq"]) for r in Q.mixed_corpus(spark, data_dir).orderBy("slot").collect()]
        assert got == expected_mix(docs, spec, total), scale


def test_budgets_hold(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    report = {r["domain"]: r for r in Q.mix_report(spark, data_dir).collect()}
    for d, r in report.items():
        assert r["bytes"] <= r["target_bytes"]
    marks = Q.progress_marks(spark, data_dir, every=7).orderBy("mark").collect()
    last = marks[-1]
    assert last["math_rows"] + last["code_rows"] + last["english_rows"] == report[None]["rows"]
