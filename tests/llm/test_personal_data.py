import random
import re

import pytest

from tokenloom.llm.personal_data import KINDS, examples, find_personal_data, learn_spans, stated_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def right(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == 1:
        return all(int(part) <= 255 for part in text.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def by_pattern(text):
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if right(k, m[0])]


def test_stated_spans_are_those_of_the_plain_patterns():
    r = random.Random(5)
    odd = ["", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "000255.1.1.1", "256.1.1.1", "@", "a@b", "+1", "é٣@x.yz", "4111 1111-1111 1111"]
    for alphabet in ("ab@.-1", "0123456789. -+", "12.", "4 1-", "+1 ().-a"):
        odd += ["".join(r.choice(alphabet) for _ in range(r.randrange(60))) for _ in range(1500)]
    for text in odd:
        assert stated_spans(text) == by_pattern(text), text


def test_long_runs_take_linear_time():
    assert stated_spans("a" * 300_000 + "1" * 300_000 + "-@" * 1000) == []


@pytest.fixture(scope="module")
def model(spark):
    return learn_spans(examples(spark))


def found(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    return {r.doc_id: [(r.text[s.start:s.end], s.kind, s.stated) for s in r.spans] for r in find_personal_data(docs, model).collect()}


def test_the_model_adds_what_patterns_miss(spark, model):
    """Made-up lines that the model has not seen."""
    got = found(spark, model, [
        (1, "Ask for Eva at (040) 555-0177 today", None), (2, "4012888888881881 4111111111111111 onder", None),
        (3, "mail lena.k (at) example.org soon", None), (4, "x +1 (974) 555-3436 5105105105105100 y", None),
        (5, "seen by eva@example.com and 10.1.2.3", None)])
    assert got == {
        1: [("(040) 555-0177", "phone", False)], 2: [("4012888888881881", "card", False), ("4111111111111111", "card", False)],
        3: [("lena.k (at) example.org", "email", False)],
        4: [("5105105105105100", "card", False), ("+1 (974) 555-3436", "phone", False)],
        5: [("eva@example.com", "email", True), ("10.1.2.3", "ip", True)]}


def test_clean_texts_stay_clean(spark, model):
    lines = ["Version 4.1 came out on 2023-11-05.", "about 250 000 people in 1987", 'token = "77debebab91ab85687d33eeaaf9ac699e1188f96"',
             "Nobody is named here.", "the 4111111111111112 of it", "pages 10-12, 3 and 77", None, "", " "]
    got = found(spark, model, list(zip(range(9), lines, ["old"] * 9)))
    assert got.keys() == set(range(9)) and not any(got.values())


def test_long_texts_and_repeated_rows(spark, model):
    text = "word " * 50_000 + "eva@example.com" + " 12" * 50_000
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id int, text string")
    assert [[(s.kind, s.start) for s in r.spans] for r in find_personal_data(docs, model).collect()] == [[("email", 250_000)]] * 2


def test_empty_tables(spark, model):
    assert find_personal_data(spark.createDataFrame([], "text string"), model).collect() == []
    untaught = learn_spans(examples(spark).limit(0))
    assert [len(r.spans) for r in find_personal_data(spark.createDataFrame([("a@b.cd 12",)], "text string"), untaught).collect()] == [1]
    assert set(KINDS) == {s.kind for r in examples(spark).collect() for s in r.spans}
