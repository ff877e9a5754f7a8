"""Jobs on small tables whose results are worked out here."""
import datetime as dt
import os

import pytest
from tokenloom.operators.mix import DomainSpec, MixSpec
from tokenloom.plans import corpus, tokenizer
from tokenloom.sources import corpora as S
from tokenloom.sources import model_store as MS

SPEC = MixSpec((DomainSpec("math", 0, "math_docs", 0.4, 4), DomainSpec("code", 1, "code_files", 0.4, 4, None, 5, ("c", "java", "zig")),
                DomainSpec("english", 2, "web_docs", 0.2, 2, 3.0)))
# Made-up texts, two of which spell out reserved markers.
TEXTS = ["There are 12 lines.\n", "the <think> marker", "there<|endoftext|>", "x", "then the other"]


@pytest.fixture(scope="module")
def model(spark, sf_small):
    path = lambda name: os.path.join(sf_small, f"{name}.parquet")
    whole = MS.read_model_tables(spark, path("tok_vocab"), path("tok_merges"))
    names = {r.token for r in whole.vocab.where("token_id < 263 + 40").collect()}
    assert len(names) == 303
    return MS.Model(whole.vocab.where("token_id < 303"), whole.merges.where("merge_rank < 40"))


@pytest.fixture
def mixed(spark):
    rows = [(2 * i, "math", i, t, len(t)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "slot long, domain string, seq long, text string, n_bytes long").repartition(3)


def test_deliveries_in_folders(spark, tmp_path):
    root = str(tmp_path / "in")
    put = lambda rows, schema, folder: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{folder}")
    put([(1, "one"), (2, "one"), (3, " ")], "doc_id long, text string", "math_docs")
    put([(5, "return 0;"), (6, "x")], "file_id long, content string", "code_files/java")
    put([(7,)], "file_id long", "code_files/c")  # without content
    put([(8, "let it be")], "file_id long, content string", "code_files/ada")  # not a listed language
    put([(1, "good", 3.5), (2, "bad", 1.0)], "doc_id long, text string, score double", "web_docs/a")
    put([(3, "unrated")], "doc_id long, text string", "web_docs/b")
    report = str(tmp_path / "absent")
    got = corpus.ingest_source_folders(spark, root, SPEC, report).drop("n_bytes").collect()
    assert sorted(map(tuple, got)) == [("code", "java", 1, 5, "return 0;"), ("english", "english", 0, 1, "good"),
                                       ("math", "math", 0, 1, "one"), ("math", "math", 0, 2, "one")]
    assert [r.folder for r in spark.read.parquet(report).collect()] == [f"{root}/code_files/zig"]
    os.mkdir(f"{root}/code_files/zig")
    with open(f"{root}/code_files/zig/part.parquet", "w") as f:
        f.write("damaged on purpose")
    with pytest.raises(Exception, match="not a Parquet file"):
        corpus.ingest_source_folders(spark, root, SPEC, report + "2").collect()


def test_absent_score_counts_as_zero(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert S.scan_scored_source(df, "english", 3.0).count() == 0
    assert [r.score for r in S.scan_scored_source(df, "english", 0.0).collect()] == [0.0]


def test_training_is_due_without_a_complete_run(spark, tmp_path):
    at = dt.datetime(2026, 1, 1)
    schema = "run_id long, fingerprint string, status string, ended_at timestamp"
    for name, rows, want in [
            ("none", [], (None, None, "train")),
            ("broken", [(1, "f", "running", None)], ("f", None, "train")),
            ("done", [(1, "f", "complete", at), (2, "f", "complete", at), (3, "g", "failed", at)], ("f", 2, "reuse"))]:
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "model_runs.parquet"))
        assert [tuple(r) for r in tokenizer.fit_or_load_model(spark, str(tmp_path / name)).collect()] == [want]


def test_audits_by_kind_of_text(spark, model, tmp_path):
    rows = [(1, "prose", "the 12 <think>"), (2, "prose", ""), (3, "code", "x=1")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "case_id int, kind string, text string").write.parquet(f"{folder}/eval_texts.parquet")
    assert sorted(map(tuple, tokenizer.roundtrip_audit(spark, folder, model).collect())) == [("code", 1, 1, 0), ("prose", 2, 2, 0)]
    report = {r.kind: r for r in tokenizer.compression_report(spark, folder, model=model).collect()}
    assert (report["code"].chars, report["code"].tokens, report["code"].below_threshold) == (3, 3, True)
    assert report["prose"].chars == 14
    checks = {r.case_id: r for r in tokenizer.verify(model, spark.createDataFrame(rows, "case_id int, kind string, text string")).collect()}
    assert checks[1].special_ids == [3] and all(r.roundtrip_ok and r.digits_isolated for r in checks.values())
    assert checks[2].chars_per_token is None
