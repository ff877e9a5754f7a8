"""Streaming admission: a restart from the checkpoint admits the same rows
as one uninterrupted run, keeps closed domains closed and never counts a
redelivered event twice."""

import datetime as dt
import random
import tempfile
from collections import Counter

from tokenloom.operators import mix as M
from tokenloom.operators.mix import DomainSpec, MixSpec
from tokenloom.streaming import admission as A
from tokenloom.streaming import corpus as C
from tokenloom.streaming import word_counts as W

SPEC = MixSpec((DomainSpec("math", 0, "m", 0.5, 1), DomainSpec("english", 1, "w", 0.5, 1, min_score=3.0)))
SCHEMA = A.ARRIVAL_SCHEMA


def rows():
    t0 = dt.datetime(2026, 1, 1)
    out = []
    sizes = [("math", 10), ("english", 10), ("math", 10), ("math", 10), ("english", 30), ("math", 5),
             ("english", 5), ("math", 1)]
    for i, (src, size) in enumerate(sizes):
        at = t0 + dt.timedelta(hours=i)
        out.append((i, at, at, src, None, 1000 + i, "y" * size, 4.0 if src == "english" else None))
    out.append(out[2])  # a redelivered event: an identical row
    return out


def land(spark, folder, part, data):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{folder}/slice-{part:03d}")


def run(spark, landing, paths):
    q = A.start_admission(spark, f"{landing}/slice-*", SPEC, 60, paths)
    q.awaitTermination()
    assert q.exception() is None


def test_restart_matches_single_run(spark):
    data = rows()
    first, second = data[:4], data[4:]
    one = tempfile.mkdtemp(prefix="stream-one-")
    land(spark, f"{one}/in", 0, first)
    land(spark, f"{one}/in", 1, second)
    p1 = A.StreamPaths(f"{one}/out", f"{one}/ck")
    run(spark, f"{one}/in", p1)

    two = tempfile.mkdtemp(prefix="stream-two-")
    p2 = A.StreamPaths(f"{two}/out", f"{two}/ck")
    land(spark, f"{two}/in", 0, first)
    run(spark, f"{two}/in", p2)
    land(spark, f"{two}/in", 1, second)
    run(spark, f"{two}/in", p2)

    a = sorted(A.admitted_rows(spark, p1).collect())
    b = sorted(A.admitted_rows(spark, p2).collect())
    assert a == b
    # Targets are 30 bytes per domain.  Math admits 10+10+10, then the 5-byte
    # row overflows and closes it, so the 1-byte row stays out; english
    # admits 10, refuses 30 and is closed, so the 5-byte row stays out.
    assert sorted(r["doc_id"] for r in a) == [1000, 1001, 1002, 1003]
    totals = {r["domain"]: r for r in A.domain_totals(spark, p2, SPEC, 60).collect()}
    assert totals["math"]["closed"] and totals["english"]["closed"]
    assert totals["math"]["bytes"] == 30 and totals["english"]["bytes"] == 10


def test_late_file_is_admitted(spark):
    t0 = dt.datetime(2026, 1, 10)
    folder = tempfile.mkdtemp(prefix="stream-late-")
    paths = A.StreamPaths(f"{folder}/out", f"{folder}/ck")
    late = t0 - dt.timedelta(days=3)
    for part, (event, at) in enumerate([(1, t0), (2, t0 + dt.timedelta(hours=1)), (3, late), (3, late)]):
        land(spark, f"{folder}/in", part, [(event, at, at, "math", None, 100 + event, "z" * 5, None)])
    run(spark, f"{folder}/in", paths)
    assert sorted(r["doc_id"] for r in A.admitted_rows(spark, paths).collect()) == [101, 102, 103]


def test_lag_with_hashed_keys(spark):
    t0 = dt.datetime(2026, 1, 1)
    at = [t0 + dt.timedelta(hours=h) for h in range(6)]
    keys = [-2**63, -5, 2**62, 2**62 + 1, 2**63 - 2]
    arrived = [at[0], at[3], at[1], at[2], at[5]]  # the second comes after the third and fourth
    data = [(i, a, t0, "math", None, k, "x", None) for i, (k, a) in enumerate(zip(keys, arrived))]
    lag = A.arrival_lag(spark.createDataFrame([*data, data[2]], SCHEMA)).collect()
    assert [tuple(r) for r in lag] == [("math", 5, 1, 1, 5 * 3600)]


def test_lag_reads_each_range_of_ids_once(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(str(tmp_path / "in"))
    plan = A.arrival_lag(spark.read.parquet(str(tmp_path / "in")))._jdf.queryExecution().executedPlan().toString()
    # For a frame that ends with the last row, Spark reads all rows left again for each row.
    assert "unboundedfollowing" not in plan
    assert "doc_id" in plan and "event_id" not in plan  # of no use once each event is there once


def test_lag_with_missing_and_repeated_values(spark):
    r, t0 = random.Random(5), dt.datetime(2026, 1, 1)
    hour = lambda h: None if h is None else t0 + dt.timedelta(hours=h)
    events = [(i, r.choice(["math", "code", None]), r.choice([None, *range(40)]), r.choice([None, *range(50)])) for i in range(90)]
    data = [(i, hour(h), t0, source, None, k, "x", None) for i, source, k, h in events]

    def late(source, key, at):
        """A missing id counts as smaller than any other, also than another missing one."""
        return at is not None and any(s == source and h is not None and h < at and (key is None or k is not None and k > key)
                                      for _, s, k, h in events)

    want = []
    for source in ("code", "math"):
        own = [(k, h) for _, s, k, h in events if s == source]
        again = sum(e[3] == source for e in data[:20])
        want.append((source, len(own), again, sum(late(source, *e) for e in own), 3600 * max(h for _, h in own if h is not None)))
    assert 0 < want[0][3] < want[0][1]
    assert sorted(map(tuple, A.arrival_lag(spark.createDataFrame(data + data[:20], SCHEMA)).collect())) == want
    assert A.arrival_lag(spark.createDataFrame([], SCHEMA)).count() == 0


MIXED = MixSpec((DomainSpec("math", 0, "m", 0.4, 4), DomainSpec("code", 1, "c", 0.4, 4, None, None, ("c", "java", "zig")),
                 DomainSpec("english", 2, "w", 0.2, 2, min_score=3.0)))


def arrivals(n=120):
    """Made-up documents that arrive out of order, some of them twice."""
    r, t0 = random.Random(3), dt.datetime(2026, 1, 1)
    keys = r.sample(range(1000), n)
    out = []
    for i, key in enumerate(keys):
        source = ["math", "code", "english"][i % 3]
        at = t0 + dt.timedelta(minutes=i)
        out.append((i, at, at, source, r.choice(["c", "java", "ada", None]) if source == "code" else None, key,
                    " ".join(["word"] * r.randint(1, 9)), 4.0 if r.random() < 0.8 else 1.0))
    return out


def streamed(spark, start, cuts, data, total, folder):
    """Run the stream after each cut; every batch brings the row before it again."""
    paths = A.StreamPaths(f"{folder}/out", f"{folder}/ck")
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(data)])):
        land(spark, f"{folder}/in", part, data[max(a - 1, 0):b])
        query = start(spark, f"{folder}/in/slice-*", MIXED, total, paths)
        query.awaitTermination()
        assert query.exception() is None
    return paths


def test_streamed_corpus_equals_the_batch_mix(spark, tmp_path):
    data, total = arrivals(), 1500
    rank = {"c": 0, "java": 1}
    docs = [(d, s or d, rank.get(s, 0), key, text, score, len(text)) for _, _, _, d, s, key, text, score in data
            if (d != "code" or s in rank) and (d != "english" or score >= 3)]
    batch = M.mix_corpus(spark.createDataFrame(docs, "domain string, stratum string, stratum_rank int, seq long, text string, "
                                                     "score double, n_bytes long"), MIXED, total)
    want = sorted(map(tuple, batch.collect()))
    assert 20 < len(want) < len(docs)
    for cuts in ([], [30, 31, 90]):
        folder = str(tmp_path / str(len(cuts)))
        paths = streamed(spark, C.start_corpus, cuts, data, total, folder)
        assert sorted(map(tuple, C.settled_corpus(spark, paths, MIXED, total, f"{folder}/mixed").collect())) == want


def test_streamed_counts_do_not_depend_on_batches(spark, tmp_path):
    data = arrivals(60)
    want = Counter(("Ġ" if i else "") + "word" for _, _, _, d, s, _, text, score in data
                   if (d != "code" or s in ("c", "java")) and (d != "english" or score >= 3) for i in range(len(text.split())))
    for cuts in ([], [10, 45]):
        paths = streamed(spark, W.start_counting, cuts, data, 1 << 20, str(tmp_path / str(len(cuts))))
        assert {r.word: r.freq for r in W.counted_words(spark, paths).collect()} == want
        assert "text" not in spark.read.parquet(paths.admitted).columns
