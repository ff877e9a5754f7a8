"""Documents beyond the budgets are neither read nor of any influence."""

from pyspark.sql import functions as F

from tokenloom.operators import mix as M
from tokenloom.operators.budget_scan import Extent, key_extent, measure_within
from tokenloom.plans import corpus as Q

STRATA = ("c", "java", "zig")


def write(spark, folder, n):
    """Made-up sources of ``n`` rows; zig is rare."""
    ids = spark.range(n)
    text = F.concat(F.lit("document number "), F.col("id").cast("string"), F.repeat(F.lit(" word"), (F.col("id") % 50).cast("int")))
    math = ids.select((F.col("id") + 1000).alias("doc_id"), text.alias("text"))
    math.write.parquet(f"{folder}/math_docs.parquet")
    math.withColumn("score", F.lit(4.0)).write.parquet(f"{folder}/web_docs.parquet")
    ids.select((F.col("id") * 7).alias("file_id"), text.alias("content"),
               F.when(F.col("id") == 5, "zig").when(F.col("id") % 3 == 0, "c").otherwise("java").alias("language")
               ).write.parquet(f"{folder}/code_files.parquet")
    spark.createDataFrame([("math", 0, "math_docs", 0.4, 4, None, None, None), ("code", 1, "code_files", 0.4, 4, None, 20, list(STRATA)),
                           ("english", 2, "web_docs", 0.2, 2, 3.0, None, None)],
                          "domain string, domain_rank int, source_table string, ratio double, weight int, min_score double, "
                          "min_chars int, strata array<string>").write.parquet(f"{folder}/mix_spec.parquet")
    return str(folder)


def test_a_long_tail_changes_nothing(spark, tmp_path):
    mixes, measured = [], []
    for n in (2000, 20_000):
        folder = write(spark, tmp_path / str(n), n)
        spec = Q.load_spec(spark, folder)
        mixes.append(sorted(Q.mixed_corpus(spark, folder, total=60_000).collect()))
        docs, targets = Q.union_sources(spark, folder, spec), spec.targets(60_000)
        found = measure_within(docs, M.NARROW, targets, {"math": ("math",), "english": ("english",)},
                               Q.extents(spark, folder, spec, "math", "english"))
        measured.append(found.count())
    assert mixes[0] == mixes[1] and len(mixes[0]) > 100
    assert measured[0] == measured[1] < 1000


def test_same_mix_as_with_all_documents(spark, tmp_path):
    folder = write(spark, tmp_path / "t", 1500)
    spec = Q.load_spec(spark, folder)
    docs = Q.union_sources(spark, folder, spec)
    for total in (0, 100, 30_000, 10**9):
        whole = M.mix_keys(docs, spec, total).collect()
        assert sorted(Q.M.mix_keys(docs, spec, total, extents=Q.extents(spark, folder, spec)).collect()) == sorted(whole), total


def test_finished_strata_are_left_out(spark, tmp_path):
    folder = write(spark, tmp_path / "t", 3000)
    spec = Q.load_spec(spark, folder)
    docs = Q.scan_code_source(spark, folder)
    extent = Q.extents(spark, folder, spec, "code")
    assert extent == {"code": Extent(0, 2999 * 7, 3000)}
    got = {r.stratum: r["count"] for r in measure_within(docs, M.NARROW, {"code": 5000}, {"code": STRATA}, extent)
           .groupBy("stratum").count().collect()}
    assert got["zig"] == 1 and got["c"] < 500 and got["java"] < 500


def test_empty_tables(spark, tmp_path):
    folder = write(spark, tmp_path / "t", 0)
    assert key_extent(spark, f"{folder}/math_docs.parquet", "doc_id") is None
    assert Q.mixed_corpus(spark, folder).collect() == []
