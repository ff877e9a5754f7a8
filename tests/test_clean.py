from pyspark.sql import functions as F

from tokenloom.functions import text as T
from tokenloom.operators import clean as C
from tokenloom.sources import corpora as S


def rows(df, col="text"):
    return [r[col] for r in df.orderBy("case_id").collect()]


def test_sanitize_cases(spark):
    # For each rule a text that it drops or changes, and one that it leaves alone.
    cases = [
        (10, None, None), (11, "\u2003\u3000\x1f", None), (12, "\u200b", "\u200b"),
        (20, "ze\x00ro\x00", "zero"), (21, "\n\x00", None),
        (30, "m³ = ７ ৪", "m3 = 7 4"), (31, "¾ of Ⅻ", "¾ of Ⅻ"),
        (40, "\tnot trimmed\n", "\tnot trimmed\n"),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "case_id int, text string")
    out = {r["case_id"]: r["text"] for r in C.sanitize_corpus(df).collect()}
    assert out == {i: text for i, _, text in cases if text is not None}


def test_single_steps(spark):
    df = spark.createDataFrame([(0, " \x00"), (1, "\x00"), (2, "b\x00²"), (3, "\n"), (4, None)], "case_id int, text string")
    assert sorted(r.case_id for r in C.drop_blank(df).collect()) == [0, 1, 2]
    assert [tuple(r) for r in C.strip_nul(df).collect()] == [(2, "b²")]
    sized = C.with_byte_length(df.where("case_id = 2"))
    assert sized.first()[-1] == 4


def test_sanitize_is_idempotent(spark):
    df = spark.createDataFrame([(0, "x\x00²"), (1, "  ①  "), (2, "plain")], "case_id int, text string")
    once = C.sanitize_corpus(df)
    assert sorted(once.collect()) == sorted(C.sanitize_corpus(once).collect())


def test_repair_utf8_replaces_maximal_subparts(spark):
    df = spark.createDataFrame([(0, bytearray(b"a\xffb")), (1, bytearray(b"ok")), (2, bytearray(b"\xe2\x82"))],
                               "case_id int, b binary")
    df = df.select("case_id", F.col("b").cast("string").alias("content"))
    out = C.repair_utf8(df, "content", out="fixed", count_col="n").orderBy("case_id").collect()
    assert [(r["fixed"], r["n"]) for r in out] == [("a\ufffdb", 1), ("ok", 0), ("\ufffd", 1)]


def test_score_filter(spark):
    df = spark.createDataFrame([(0, 3.0), (1, 4.0), (2, float("nan")), (3, 2.99), (4, None), (5, 2.999999)],
                               "case_id int, score double")
    assert sorted(r["case_id"] for r in C.filter_min_score(df, 3.0).collect()) == [0, 1, 2]


def test_min_length_counts_code_points(spark):
    df = spark.createDataFrame([(0, "x" * 20), (1, " " + "x" * 19 + "\n"), (2, "é" * 19), (3, "é" * 20)],
                               "case_id int, text string")
    assert sorted(r["case_id"] for r in C.filter_min_length(df, 20).collect()) == [0, 3]


def test_scan_cleans_only_what_it_keeps(spark, tmp_path):
    # Odd texts made up for the test; malformed bytes count as one character each.
    texts = [None, "", " \x00\n", "\u3000\x85", " abcd\x00 ", " ab\x00cde\n", "²³½④三", "\u3000²³④ ", b"\xff\x85\xe2\x82 x", "abcde"]
    rows = [(i, "c", None if t is None else bytearray(t if isinstance(t, bytes) else t.encode())) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_id long, language string, b binary")
    df.select("file_id", "language", F.col("b").cast("string").alias("content")).write.parquet(str(tmp_path / "in"))
    files = spark.read.parquet(str(tmp_path / "in"))
    scan = lambda n: S.scan_stratified_source(files, "code", ["c"], n)
    assert {r.seq: r.text for r in scan(5).collect()} == {5: " abcde\n", 6: "23½43", 8: "\ufffd\ufffd\ufffd x", 9: "abcde"}
    for n in (None, 0, 1):
        assert sorted(r.seq for r in scan(n).collect()) == [4, 5, 6, 7, 8, 9]
    plan = scan(5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("translate(") == 1  # numerals are folded in the result, not to choose files


def test_folding_keeps_length_and_white_space():
    src, dst = T.numeral_fold_table()
    assert not set(src + dst) & set(T.STRIP_WS) and len(src) == len(dst)


def test_fold_table_follows_numeric_value():
    src, dst = T.numeral_fold_table()
    table = dict(zip(src, dst))
    assert table["²"] == "2" and table["①"] == "1" and table["ⅱ"] == "2" and table["三"] == "3"
    assert "½" not in table and "Ⅹ" not in table and "十" not in table and "⅞" not in table
    assert len(src) == len(dst)


def test_fold_counts(spark):
    df = spark.createDataFrame([(0, "a²b①"), (1, "plain 12")], "case_id int, text string")
    out = C.fold_numerals(df, "text", count_col="n").orderBy("case_id").collect()
    assert [(r["text"], r["n"]) for r in out] == [("a2b1", 2), ("plain 12", 0)]
