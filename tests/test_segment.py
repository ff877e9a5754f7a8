from pyspark.sql import functions as F

from tokenloom.functions import byte_alphabet as B
from tokenloom.operators import segment as G

# One or two texts for each kind of piece.
CASES = [
    ("We'll", ["We", "'ll"]),
    ("WE'LL", ["WE", "'", "LL"]),
    (" Grüße aus Köln", [" Grüße", " aus", " Köln"]),
    ("100 €!\n\nJa", ["1", "0", "0", " €!\n\n", "Ja"]),
    ("eins \t\r\n zwei", ["eins", " \t\r\n", " zwei"]),
    ("drei\t\tvier", ["drei", "\t\t", "vier"]),
    ("Abb. ⅷ/٤", ["Abb", ".", " ", "ⅷ", "/", "٤"]),
    ("", []),
]


def test_pretoken_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, text string")
    got = {r["id"]: r["p"] for r in df.select("id", G.pretoken_array(F.col("text")).alias("p")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i][0]


def test_offsets_and_concatenation(spark):
    df = spark.createDataFrame([(0, "héllo wörld 42\n"), (1, "x")], "id int, text string")
    rows = G.isolate_digits(df, ["id"]).orderBy("id", "pos").collect()
    for doc in (0, 1):
        mine = [r for r in rows if r["id"] == doc]
        assert mine[0]["byte_start"] == 0
        for a, b in zip(mine, mine[1:]):
            assert a["byte_end"] == b["byte_start"]
    checks = G.piece_check(df, ["id"]).collect()
    assert all(r["ok"] for r in checks)


def test_rows_of_each_form(spark):
    df = spark.createDataFrame([(7, "é 4")], "id int, text string")
    rows = lambda found: [tuple(r) for r in found.orderBy("pos").collect()]
    assert rows(G.split_pieces(df, ["id"])) == [(7, 0, "é", 0, 2), (7, 1, " 4", 2, 4)]
    assert rows(G.isolate_digits(df, ["id"])) == [(7, 0, "é", 0, 2), (7, 1, " ", 2, 3), (7, 2, "4", 3, 4)]
    assert rows(G.pretokenize(df, ["id"])) == [(7, 0, "Ã©", 0, 2), (7, 1, "Ġ", 2, 3), (7, 2, "4", 3, 4)]


def test_pieces_are_not_shuffled(spark):
    df = spark.createDataFrame([(7, "a b")], "id int, text string")
    plan = G.pretokenize(df, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_pieces_are_not_sorted(spark):
    df = spark.createDataFrame([(7, "a b"), (8, None)], "id int, text string")
    found = G.split_pieces(df, ["id"])
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(7, 0, "a", 0, 1), (7, 1, " b", 1, 3)]


def test_single_digits_are_not_sorted(spark):
    df = spark.createDataFrame([(7, "é42"), (8, ""), (9, "1")], "id int, text string")
    found = G.isolate_digits(df, ["id"])
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(7, 0, "é", 0, 2), (7, 1, "4", 2, 3), (7, 2, "2", 3, 4), (9, 0, "1", 0, 1)]


def test_no_documents_wait_for_their_offsets(spark):
    # A Python step would keep thousands of documents with all their pieces in a queue.
    df = spark.createDataFrame([(7, "é4" * 500), (8, None), (9, " ")], "id int, text string")
    found = G.isolate_digits(df, ["id"])
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    want = [(7, i, "é4"[i % 2], 3 * (i // 2) + 2 * (i % 2), 3 * (i // 2) + 2 + i % 2) for i in range(1000)]
    assert sorted(map(tuple, found.collect())) == want + [(9, 0, " ", 0, 1)]


def test_small_documents_are_counted_in_all_tasks(spark):
    df = spark.createDataFrame([(i, "ab 12") for i in range(9)], "id int, text string")
    found = G.count_pretokens(df, spread_by=["id"])
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("1", 9, 1), ("2", 9, 1), ("ab", 9, 2), ("Ġ", 9, 1)]


def test_counts_of_pretokens(spark):
    df = spark.createDataFrame([("so so 1",), ("so",), (None,)], "text string")
    assert sorted(map(tuple, G.count_pretokens(df).collect())) == [("1", 1, 1), ("so", 2, 2), ("Ġ", 1, 1), ("Ġso", 1, 3)]


def test_byte_alphabet():
    table = B.byte_to_symbol()
    assert len(set(table)) == 256
    assert table[32] == "Ġ" and table[10] == "Ċ" and table[0] == "Ā" and table[65] == "A"


def test_byte_symbols_in_spark(spark):
    df = spark.createDataFrame([(" é\n\x00",)], "t string")
    sym = df.select(B.to_symbols(F.col("t")).alias("s")).first()["s"]
    assert sym == "ĠÃ©ĊĀ"
    back = df.select(B.latin1_to_text(B.symbols_to_latin1(B.to_symbols(F.col("t")))).alias("b")).first()["b"]
    assert back == " é\n\x00"
