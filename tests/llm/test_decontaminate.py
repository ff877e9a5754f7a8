import random

from tokenloom.llm import decontaminate as d


def distances(item, text):
    """Errors of the best stretch that ends after each character."""
    column = list(range(len(item) + 1))
    out = [column[-1]]
    for c in text:
        new = [0]
        for i, x in enumerate(item, 1):
            new.append(min(column[i] + 1, new[-1] + 1, column[i - 1] + (x != c)))
        column = new
        out.append(column[-1])
    return out


def test_best_match_is_the_smallest_edit_distance():
    r = random.Random(2)
    for _ in range(300):
        item = "".join(r.choice("abc") for _ in range(r.randrange(1, 90)))
        text = "".join(r.choice("abc") for _ in range(r.randrange(0, 120)))
        every = distances(item, text)
        assert d.best_match(item, text) == (min(every), every.index(min(every)))


def test_finds_items_with_changed_characters(spark, monkeypatch):
    r = random.Random(5)
    make = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randrange(2, 8))) for _ in range(n))
    items = [(i, make(30)) for i in range(6)] + [(7, None), (8, "  ")]
    docs, wanted = [(100, None, 0), (101, "", 0), (102, make(300), 0)], set()
    for i, item in items[:6]:
        for j, edits in enumerate((0, 3, len(item) * 6 // 100, len(item) * 6 // 100 + 12)):
            changed = list(item.upper().replace(" ", " \n"))
            for at in sorted(r.sample(range(0, len(changed) - 1, 7), min(edits, len(changed) // 7)), reverse=True):
                changed[at] = "#"
            docs.append((i * 10 + j, make(40) + " " + "".join(changed) + " " + make(40), 1))
            if j < 3:
                wanted.add((i * 10 + j, i))
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = d.find_items(df, bench, 6).collect()
    assert {(x.doc_id, x.item_id) for x in found} == wanted and len(found) == len(wanted)
    monkeypatch.setattr(d, "PASS_CHARS", 300)  # several passes
    assert sorted(d.find_items(df, bench, 6).collect()) == sorted(found)
    kept = d.drop_contaminated(df, bench)
    assert kept.columns == df.columns
    assert {x.doc_id for x in kept.collect()} == {x[0] for x in docs} - {x for x, _ in wanted}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert d.find_items(docs, items).collect() == []
    assert d.find_items(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
