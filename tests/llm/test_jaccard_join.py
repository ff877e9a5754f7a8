import random

import numpy as np
import pytest

from tokenloom.llm.jaccard_join import Profiles, join_similar, keep_one_of_each, profiles
from tokenloom.llm.set_search import link


def shingles(text, k):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))}


def brute_force(docs, k, percent):
    sets = {d: shingles(t, k) for d, t in docs}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {(d, len(sets[d]), g) for d, g in group.items()}


def invented(seed):
    """Made-up texts: families of edited copies, shared passages and odd rows."""
    r = random.Random(seed)
    word = lambda: "w%d" % int(r.paretovariate(0.6) % 3000)
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two", "É two three", "é two three"]
    for _ in range(25):
        words = [word() for _ in range(r.choice([5, 12, 40, 150, 400]))]
        for _ in range(r.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(r.randrange(0, 1 + len(words) // 30 + 1)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + (" " + passage if r.random() < 0.3 else ""))
            if r.random() < 0.2:
                texts.append(texts[-1])
    r.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("k, percent, block", [(3, 90, 500_000), (5, 80, 500_000), (3, 70, 400)])
def test_same_groups_as_comparing_all_pairs(spark, k, percent, block):
    docs = invented(percent)
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, component string").repartition(3)
    got = {tuple(r) for r in join_similar(df, k=k, percent=percent, block=block).collect()}
    assert got == brute_force(docs, k, percent)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert join_similar(df).collect() == []


def test_one_document_of_each_group_stays(spark):
    text = " ".join("word%d" % i for i in range(100))
    df = spark.createDataFrame([(5, text, 1), (2, text + " end", 2), (9, text, 3), (4, "other", 4), (7, None, 5), (8, None, 6)],
                               "doc_id long, text string, n_shingles int")
    kept = keep_one_of_each(df)
    assert kept.columns == ["doc_id", "text", "n_shingles"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 7, 8]


def test_links_connect_what_all_pairs_connect():
    r = np.random.default_rng(3)
    base = r.choice(10**6, 50, replace=False)
    sets = []
    for _ in range(120):
        keep = base[r.random(50) > r.choice([0.02, 0.1, 0.3])]
        sets.append(np.unique(np.concatenate((keep, r.choice(10**6, r.integers(1, 5))))).astype(np.uint64))

    def groups(pairs):
        g = list(range(len(sets)))
        for a, b in pairs:
            g = [g[a] if x == g[b] else x for x in g]
        return sorted(sorted(i for i, x in enumerate(g) if x == y) for y in set(g))

    s = [set(x.tolist()) for x in sets]
    every = [(a, b) for a in range(120) for b in range(a) if 100 * len(s[a] & s[b]) >= 80 * len(s[a] | s[b])]
    assert groups(link(sets, 80)) == groups(every)


def test_profiles_differ_by_no_more_than_the_sets():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 2**64, 6000, dtype=np.uint64))
    sets = [base[:n] for n in (1, 100, 128, 129, 900, 5000)] + [base[40:940], base[1000:]]
    rows = profiles(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))))
    group = Profiles(rows, np.array([len(s) for s in sets]))
    for i, one in enumerate(sets):
        apart = group.apart(i)
        assert apart[i] == 0
        assert all(apart[j] <= len(np.setxor1d(one, other)) for j, other in enumerate(sets))
    # Long sets without a common member are told apart.
    assert Profiles(profiles(base, np.array([0, 3000, 6000])), np.array([3000, 3000])).apart(0)[1] > 0.5625 * 3000
