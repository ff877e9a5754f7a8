"""Language, quality and word models on made-up texts, with held-out accuracy."""
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tokenloom.llm.language_id import best_paths, identify, learn_languages
from tokenloom.llm.quality import learn_quality, score_quality
from tokenloom.llm import word_model as words
from tokenloom.llm.word_model import score_texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["да", "не", "то", "ли"]}


def sentence(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def languages(spark):
    r = random.Random(1)
    rows = [(sentence(r, lang, 40), lang) for lang in SYLLABLES for _ in range(20)] + [(None, "aa"), ("x", None), ("", "bb")]
    return learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(3))


def test_languages_of_unseen_texts(spark, languages):
    r = random.Random(2)
    mixed = sentence(r, "aa", 12) + " 12 " + sentence(r, "cc", 9)
    rows = [(i, sentence(r, lang, 5), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "und"), (101, " 12 !? ", "und"), (102, mixed, "aa"), (103, "ჩემი", None), (104, "× ÷", "und"), (105, "١٢٣ १२३", "und"),
           (106, sentence(r, "bb", 200_000), "bb"), (0, sentence(r, "aa", 5), "aa")]
    df = spark.createDataFrame(rows + odd, "doc_id int, text string, score string")
    got = {x.doc_id: x for x in identify(df, languages).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows + odd if lang)
    assert got[103].lang_pred in SYLLABLES
    assert [tuple(s) for s in got[102].spans] == [("aa", 0, 11), ("cc", 13, 21)]
    assert abs(got[102].score - 12 / 21) < 1e-9 and got[100].score == 0 and got[100].spans == []


def test_no_languages(spark):
    df = spark.createDataFrame([("a",)], "text string")
    model = learn_languages(df.withColumn("lang", df.text).limit(0))
    assert [x.lang_pred for x in identify(df, model).collect()] == ["und"]


def test_best_paths_match_trying_all():
    r = np.random.default_rng(1)
    first = np.array([0, 4, 4, 9, 10])
    scores = r.normal(size=(10, 3)).astype(np.float32)
    path = best_paths(scores.copy(), first, 1.0)
    for a, b in zip(first, first[1:]):
        value = lambda p: sum(scores[a + i, s] for i, s in enumerate(p)) - sum(x != y for x, y in zip(p, p[1:]))
        every = [[]]
        for _ in range(b - a):
            every = [[*p, s] for p in every for s in range(3)]
        assert abs(value(path[a:b].tolist()) - max(map(value, every))) < 1e-4


def test_quality_of_unseen_texts(spark):
    r = random.Random(3)
    make = lambda good: sentence(r, "aa", 60) if good else " ".join(w.upper() + "!!" for w in sentence(r, "aa", 60).split())
    docs = spark.createDataFrame([(i, make(i % 3 > 0)) for i in range(600)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, None), (301, 7)], "doc_id long, quality int")
    scored = {x.doc_id: x.score for x in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600))
    assert 0 <= scored[900] <= 1 and scored[900] == scored[901]
    assert {x.score for x in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_learns_from_labels_of_given_texts(spark):
    # Made-up texts for one label in a hundred.
    r = random.Random(6)
    make = lambda good: sentence(r, "aa", 60) if good else " ".join(w.upper() + "!!" for w in sentence(r, "aa", 60).split())
    docs = spark.createDataFrame([(i, make(i % 2)) for i in range(200)], "doc_id long, text string")
    labels = spark.range(20000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    scored = score_quality(docs, learn_quality(docs, labels, most=200)).collect()
    assert all((x.score >= 0.5) == x.doc_id % 2 for x in scored)


def test_text_scores(spark):
    r = random.Random(4)
    rows = [(i, sentence(r, list(SYLLABLES)[i % 3], 30)) for i in range(300)] + [(900, None), (901, "Unseen unseen")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    train = [t for i, t in rows if i % 5 and i < 300]
    got = {x.doc_id: x for x in score_texts(df, df.where("doc_id % 5 != 0 and doc_id < 300")).collect()}
    counts = {"": len(train)}
    for t in train:
        for w in t.split():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, t in rows:
        words = [w.lower() for w in (t or "").split()] + [""]
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert abs(got[i].base_score - base) < 1e-6
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    unseen = [x for i, x in got.items() if i % 5 == 0 and i < 300]
    assert sum(x.score > x.base_score for x in unseen) > 0.9 * len(unseen)
    assert score_texts(df.limit(2), df.limit(0)).count() == 2


def test_chances_of_all_words_add_up(spark):
    r = random.Random(7)
    texts = [sentence(r, lang, 30) for lang in list(SYLLABLES) * 40]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    model, _ = words.learn_model(df, most=100)
    assert np.abs(model.choices).max() > 0.1
    leaves = np.arange(100 + words.CLASSES)
    kinds = np.empty(len(leaves), int)
    kinds[100:] = np.arange(words.CLASSES)
    known = {h: k for t in texts for h, k in zip(*(lambda w, g, _: (w.tolist(), model.classes[g].tolist()))(*words.tokens(pa.array([t]))))}
    kinds[:100] = [known[h] for h in model.table.words[:100].tolist()]
    for context, last, before in ((0, 0, 0), (37, 11, -5), (16000, 2**30, 77)):
        chance = words.log_odds(model.weights, np.array([context]))[0, kinds]
        pair = [np.full(len(leaves), x, np.int32) for x in (last, before)]
        chance = chance + model.tree.log_chance(model.choices, *pair, leaves)
        assert abs(np.exp(chance).sum() - 1) < 1e-4


def test_scores_of_odd_tables(spark):
    r = random.Random(8)
    texts = [sentence(r, "aa", 20) for _ in range(50)]
    learned = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = [(1, texts[0], 5.0), (1, texts[0], 6.0), (2, sentence(r, "aa", 300_000), 7.0), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = score_texts(df, learned).collect()
    one, other = (x for x in got if x.doc_id == 1)
    assert one == other and {x.doc_id: x.n_tokens for x in got} == {1: 21, 2: 300_001, None: 1}
    assert score_texts(df.limit(0), learned).count() == 0


def test_word_order_within_a_class_counts(spark):
    # Made-up words with one ending, so all are of one class; each has one successor.
    names = [a + b + "ing" for a in "bdfgklmnprst" for b in "aeiou"]
    r = random.Random(5)
    starts = [r.randrange(len(names)) for _ in range(400)]
    rows = [(i, " ".join(names[(s + j) % len(names)] for j in range(30))) for i, s in enumerate(starts)]
    shuffled = [(1000 + i, " ".join(r.sample(t.split(), 30))) for i, t in rows[:40]]
    df = spark.createDataFrame(rows + shuffled, "doc_id long, text string")
    got = {x.doc_id: x.score for x in score_texts(df, df.where("doc_id between 40 and 999")).collect()}
    assert all(got[i] > got[1000 + i] + 5 for i in range(40))
