"""Tokenizer jobs: segmentation, vocabulary training, stored models,
encoding, decoding and audits."""

from __future__ import annotations

import hashlib
import json
import string
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tokenloom.functions import byte_alphabet as B
from tokenloom.functions import patterns as P
from tokenloom.operators import clean as C
from tokenloom.operators import encode as E
from tokenloom.operators import segment as G
from tokenloom.operators import train as TR
from tokenloom.operators.merge_log import MergeLog
from tokenloom.plans.corpus import build_training_corpus, load_spec, mixed_corpus, read, union_sources
from tokenloom.session import folder_names, hadoop_path_exists, local_table, table_path, work_dir
from tokenloom.sources import model_store as MS

MODEL_MAX_LENGTH = 131072
MERGES_SCHEMA = "rank int, left_id int, right_id int, new_id int, token string, freq long"


def stored_model(spark: SparkSession, data_dir: str) -> MS.Model:
    return MS.read_model_tables(spark, table_path(data_dir, "tok_vocab"), table_path(data_dir, "tok_merges"))


def clean_web(spark, data_dir):
    return C.sanitize_corpus(read(spark, data_dir, "web_docs").select("doc_id", "text"))


# --------------------------------------------------------- segmentation

def split_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.split_pieces(clean_web(spark, data_dir), ["doc_id"])


def isolate_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.isolate_digits(clean_web(spark, data_dir), ["doc_id"])


def byte_symbol_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = clean_web(spark, data_dir)
    ex = docs.select("doc_id", F.posexplode(G.pretoken_array(F.col("text"))).alias("pos", "piece"))
    return ex.select("doc_id", F.col("pos").cast("int").alias("pos"), B.to_symbols(F.col("piece")).alias("symbols"))


def piece_concat_check(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = C.sanitize_corpus(read(spark, data_dir, "math_docs").select("doc_id", "text"))
    return G.piece_check(docs, ["doc_id"])


def pretokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.pretokenize(mixed_corpus(spark, data_dir).select("domain", "seq", "text"), ["domain", "seq"])


def count_pretokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.count_pretokens(mixed_corpus(spark, data_dir), spread_by=["domain", "seq"])


# --------------------------------------------------------------- training

def _symbol_ids(spark):
    syms = B.symbols_in_order()
    return spark.createDataFrame([(s, TR.N_SPECIAL + i) for i, s in enumerate(syms)], "sym string, id int")


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    words = TR.word_table(count_pretokens(spark, data_dir))
    pairs = TR.count_pairs(words)
    ids = _symbol_ids(spark)  # 256 rows, a constant alphabet
    left = ids.select(F.col("sym").alias("left"), F.col("id").alias("left_id"))
    right = ids.select(F.col("sym").alias("right"), F.col("id").alias("right_id"))
    return (pairs.join(F.broadcast(left), "left_id").join(F.broadcast(right), "right_id")
            .select("left", "right", F.col("left_id").cast("int"), F.col("right_id").cast("int"), "freq"))


def select_merges(spark: SparkSession, data_dir: str, min_frequency: int = 2, k: int = 512) -> DataFrame:
    words = TR.word_table(count_pretokens(spark, data_dir))
    top = TR.top_pairs(TR.count_pairs(words), min_frequency, k).collect()
    rows = [(i, r["left_id"], r["right_id"], r["freq"]) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, left_id int, right_id int, freq long")


def apply_merge_batch(spark: SparkSession, data_dir: str, max_batch: int = 8,
                      min_frequency: int = 2, k: int = 512) -> DataFrame:
    """The word table after one batch of merges chosen from the initial
    candidates; symbols are returned as token strings."""
    words = TR.word_table(count_pretokens(spark, data_dir)).checkpoint(eager=True)
    top = TR.top_pairs(TR.count_pairs(words), min_frequency, k).collect()
    tokens = TR.base_vocabulary()
    batch = TR.choose_batch([(r["left_id"], r["right_id"], r["freq"]) for r in top], tokens,
                            {t: i for i, t in enumerate(tokens)}, max_size=max_batch,
                            min_frequency=min_frequency)
    table = tokens + [b[3] for b in batch if b[2] >= len(tokens)]
    merged = TR.apply_batch(words, batch)
    names = E.constant_array(table)
    return merged.select("word", F.transform(TR.word_ids(F.col("w")), lambda i: F.try_element_at(names, i + 1)).alias("symbols"),
                         "freq")


def train_bpe(spark: SparkSession, data_dir: str, vocab_size: int = 1263, min_frequency: int = 2) -> DataFrame:
    """Merges learned from the mixed training corpus, one row per merge."""
    res = TR.train_bpe(spark, count_pretokens(spark, data_dir), vocab_size, min_frequency)
    return spark.createDataFrame(res.merges, MERGES_SCHEMA)


# ----------------------------------------------------------------- models

def read_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.merges_with_ids(stored_model(spark, data_dir))


def validate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.validate(stored_model(spark, data_dir))


def lookup_token_ids(spark: SparkSession, data_dir: str, fallback: int = P.UNK_ID) -> DataFrame:
    model = stored_model(spark, data_dir)
    sides = model.merges.select("merge_rank", F.inline(F.array(
        F.struct(F.lit("left").alias("side"), F.col("left_token").alias("token")),
        F.struct(F.lit("right").alias("side"), F.col("right_token").alias("token")))))
    # The vocabulary is bounded by the model's size setting.
    vocab = F.broadcast(model.vocab.select("token", "token_id"))
    return sides.join(vocab, "token", "left").select(
        "merge_rank", "side", "token",
        F.coalesce("token_id", F.lit(fallback)).cast("int").alias("token_id"),
        F.col("token_id").isNotNull().alias("found"))


def model_meta(spark: SparkSession, vocab: DataFrame, run: dict) -> DataFrame:
    roles = F.create_map(F.lit("bos"), F.lit(P.SPECIAL_TOKENS[P.EOS_ID]), F.lit("eos"), F.lit(P.SPECIAL_TOKENS[P.EOS_ID]),
                         F.lit("pad"), F.lit(P.SPECIAL_TOKENS[P.PAD_ID]), F.lit("unk"), F.lit(P.SPECIAL_TOKENS[P.UNK_ID]))
    return vocab.agg(F.count(F.lit(1)).cast("int").alias("vocab_size_achieved")).select(
        F.lit(run["run_id"]).cast("long").alias("run_id"),
        F.lit(run["vocab_size_target"]).cast("int").alias("vocab_size_target"),
        "vocab_size_achieved",
        F.lit(run["min_frequency"]).cast("int").alias("min_frequency"),
        roles.alias("roles"),
        F.lit(MODEL_MAX_LENGTH).alias("model_max_length"),
        F.lit(run["started_at"]).cast("timestamp").alias("started_at"),
        F.lit(run["ended_at"]).cast("timestamp").alias("ended_at"))


def model_meta_record(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Settings row of the stored tokenizer for a complete run (by default
    the latest complete one)."""
    runs = read(spark, data_dir, "model_runs")
    done = runs.filter(F.col("status") == "complete")
    if run_id is not None:
        done = done.filter(F.col("run_id") == run_id)
    row = done.orderBy(F.desc("ended_at"), F.desc("run_id")).first()
    if row is None:
        return spark.createDataFrame([], "run_id long, vocab_size_target int, vocab_size_achieved int, "
                                         "min_frequency int, roles map<string,string>, model_max_length int, "
                                         "started_at timestamp, ended_at timestamp")
    return model_meta(spark, read(spark, data_dir, "tok_vocab"), row.asDict())


def fit_or_load_model(spark: SparkSession, data_dir: str, fingerprint: str | None = None) -> DataFrame:
    """Reuse decision for a settings fingerprint: the latest complete run
    with that fingerprint (ties: largest run id), else train.  Without a given
    fingerprint it is that of the latest complete run, or of the latest of all."""
    runs = read(spark, data_dir, "model_runs")
    if fingerprint is None:
        latest = runs.orderBy(F.desc(F.col("status") == "complete"), F.desc("ended_at"), F.desc("run_id")).first()
        fingerprint = latest and latest["fingerprint"]
    return reuse_decision(runs, fingerprint)


def reuse_decision(runs: DataFrame, fingerprint: str) -> DataFrame:
    best = (runs.filter((F.col("fingerprint") == F.lit(fingerprint)) & (F.col("status") == "complete"))
            .agg(F.max_by("run_id", F.struct("ended_at", "run_id")).alias("reuse_run_id")))
    return best.select(F.lit(fingerprint).cast("string").alias("fingerprint"), F.col("reuse_run_id").cast("long"),
                       F.when(F.col("reuse_run_id").isNotNull(), F.lit("reuse")).otherwise(F.lit("train")).alias("action"))


def export_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the model tables with their settings and render the portable
    JSON description; returns the rendered document."""
    out_dir = out_dir or work_dir(spark, "model")
    model = stored_model(spark, data_dir)
    meta = model_meta_record(spark, data_dir)
    paths = MS.write_model(model, meta, out_dir)
    return spark.read.text(paths["json"], wholetext=True).withColumnRenamed("value", "json")


def read_tokenizer_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render the stored model as the portable single-file description, load
    that file back into vocabulary and merge tables, and return merges with
    the ids of both parts and of the result, as ``read_model`` does for the
    stored tables.  Equal results show the description loses nothing."""
    out_dir = out_dir or work_dir(spark, "model-json")
    model = stored_model(spark, data_dir)
    path = f"{out_dir}/tokenizer_json"
    MS.tokenizer_json(model).coalesce(1).write.mode("overwrite").text(path)
    return MS.merges_with_ids(MS.read_tokenizer_json(spark, path))


def settings_fingerprint(spark: SparkSession, data_dir: str, vocab_size: int, min_frequency: int,
                         total: int | None = None) -> str:
    """Digest of the training settings and of the content of every input
    table, whatever the order of its rows; a missing table counts as such."""
    parts = {"vocab_size": vocab_size, "min_frequency": min_frequency, "pattern": P.PIECE, "digits": P.DIGIT, "total": total}
    for name in ("math_docs", "code_files", "web_docs", "mix_spec"):
        try:
            rows = read(spark, data_dir, name)
        except AnalysisException:
            parts[name] = None
            continue
        row = F.xxhash64(*sorted(rows.columns))
        # The sum tells repeated rows apart, which cancel out in the other.
        parts[name] = list(rows.agg(F.count("*"), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 20)))).first())
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:16]


def stored_run(spark: SparkSession, model_dir: str, fingerprint: str) -> DataFrame | None:
    """The completion record of the latest complete model under
    ``model_dir`` trained with ``fingerprint``, else None.  Each run stores
    its model in its own ``run-<id>`` folder with the record written last, so
    a folder without a record is an interrupted run and is never reused."""
    pattern = f"{model_dir.rstrip('/')}/run-*/model_meta"
    try:
        meta = spark.read.parquet(pattern)
    except AnalysisException:
        return None
    match = meta.filter((F.col("status") == "complete") & (F.col("fingerprint") == F.lit(fingerprint)))
    latest = match.orderBy(F.desc("ended_at"), F.desc("run_id")).limit(1).cache()
    return latest if latest.count() > 0 else None


def train_tokenizer_job(spark: SparkSession, data_dir: str, vocab_size: int = 32768, min_frequency: int = 2,
                        out_dir: str | None = None, total: int | None = None,
                        most_merges: int | None = None) -> DataFrame | None:
    """Mix the corpus, learn the vocabulary, store vocabulary, merges and
    settings, and write the run marker last.  Returns the run record.

    Models are stored under ``out_dir`` (by default a new folder under the
    checkpoint directory), one ``run-<id>`` folder per run.  When ``out_dir``
    already holds a complete model whose record carries the same settings
    fingerprint, that model is reused and nothing is trained.  The counted words are
    stored there, and merges as they are learned (see ``progress_dir``), so a run that
    breaks off is gone on with by the next one.

    ``total`` is the size of the mixed corpus in bytes, by default in proportion to
    the sources.  ``most_merges`` ends this run early, after so many new merges; it
    then stores no model, and None is returned."""
    fingerprint = settings_fingerprint(spark, data_dir, vocab_size, min_frequency, total)
    if out_dir is not None:
        reused = stored_run(spark, out_dir, fingerprint)
        if reused is not None:
            return reused
    out_dir = out_dir or work_dir(spark, "trained-model")
    started = datetime.now(timezone.utc)
    run_id = int(started.timestamp() * 1000)
    counts = stored_counts(spark, data_dir, total, f"{out_dir.rstrip('/')}/words-{fingerprint}")
    res = TR.train_bpe(spark, counts, vocab_size, min_frequency, log=progress_dir(out_dir, fingerprint), most_merges=most_merges)
    if not res.complete:
        return None
    model = learned_model(spark, res)
    ended = datetime.now(timezone.utc)
    run = {"run_id": run_id, "vocab_size_target": vocab_size,
           "min_frequency": min_frequency, "started_at": started, "ended_at": ended}
    meta = model_meta(spark, model.vocab, run).withColumn("fingerprint", F.lit(fingerprint)) \
        .withColumn("status", F.lit("complete")).withColumn("rounds", F.lit(res.rounds))
    paths = MS.write_model(model, meta, f"{out_dir.rstrip('/')}/run-{run_id}")
    return spark.read.parquet(paths["meta"])


def stored_counts(spark: SparkSession, data_dir: str, total: int | None, folder: str) -> DataFrame:
    """Pre-token counts of the mixed corpus, as an earlier run has stored them under
    ``folder``, else counted and stored now.  Each run writes to a folder of its own,
    and one without Spark's mark of success is never read."""
    whole = [n for n in folder_names(spark, folder) if hadoop_path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    name = whole[0] if whole else uuid.uuid4().hex[:12]
    if not whole:
        counts = G.count_pretokens(mixed_corpus(spark, data_dir, total), spread_by=["domain", "seq"])
        counts.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def progress_dir(out_dir: str, fingerprint: str) -> str:
    """Where training with these settings keeps the merges learned so far."""
    return f"{out_dir.rstrip('/')}/progress-{fingerprint}"


def learned_model(spark: SparkSession, res: TR.TrainResult) -> MS.Model:
    """The vocabulary and merge tables of a training result."""
    vocab = local_table(
        spark, [(i, t, "special" if i < TR.N_SPECIAL else ("byte" if i < TR.N_SPECIAL + 256 else "merge"))
         for i, t in enumerate(res.vocab)], "token_id int, token string, kind string")
    merges = local_table(
        spark, [(m[0], res.vocab[m[1]], res.vocab[m[2]]) for m in res.merges],
        "merge_rank int, left_token string, right_token string")
    return MS.Model(vocab, merges)


def train_from_counts(spark: SparkSession, counts: DataFrame, vocab_size: int = 32768, min_frequency: int = 2,
                      out_dir: str | None = None) -> DataFrame:
    """Learn a model from pre-token counts (word, freq) alone, such as a stream keeps,
    store vocabulary and merges, and return the merges."""
    res = TR.train_bpe(spark, counts, vocab_size, min_frequency)
    model, out_dir = learned_model(spark, res), (out_dir or work_dir(spark, "counted-model")).rstrip("/")
    model.vocab.write.mode("overwrite").parquet(f"{out_dir}/vocab")
    model.merges.write.mode("overwrite").parquet(f"{out_dir}/merges")
    return spark.createDataFrame(res.merges, MERGES_SCHEMA)


def resume_interrupted_training(spark: SparkSession, data_dir: str, vocab_size: int = 32768, min_frequency: int = 2,
                                out_dir: str | None = None, most_merges: int = 500) -> DataFrame:
    """Train in two runs, the first of which breaks off after ``most_merges``; the
    second goes on from what the first has stored.  Returns the merges of the
    finished model with the run that learned each."""
    out_dir = out_dir or work_dir(spark, "resumed-model")
    train_tokenizer_job(spark, data_dir, vocab_size, min_frequency, out_dir, most_merges=most_merges)
    run = train_tokenizer_job(spark, data_dir, vocab_size, min_frequency, out_dir).first()
    log = MergeLog(spark, progress_dir(out_dir, run["fingerprint"]))
    return spark.createDataFrame([(*m, r) for m, r in zip(log.merges, log.runs)],
                                 MERGES_SCHEMA + ", run int")


def train_and_verify_tokenizer(spark: SparkSession, data_dir: str, total: int = 1 << 30, vocab_size: int = 32768,
                               min_frequency: int = 2, out_dir: str | None = None) -> DataFrame:
    """Train on a mixed corpus of ``total`` bytes, store the model, load it back from
    its standard single file and verify it on the fixed strings.  The report, one
    row for each string, is stored next to the model."""
    out_dir = (out_dir or work_dir(spark, "verified-model")).rstrip("/")
    run = train_tokenizer_job(spark, data_dir, vocab_size, min_frequency, out_dir, total).first()
    folder = f"{out_dir}/run-{run['run_id']}"
    report = verify(MS.read_tokenizer_json(spark, f"{folder}/tokenizer_json"), read(spark, data_dir, "eval_texts"))
    report.drop("special_ids").write.mode("overwrite").parquet(f"{folder}/verification")
    return spark.read.parquet(f"{folder}/verification")


def trained_vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = 32768, min_frequency: int = 2,
                       out_dir: str | None = None) -> DataFrame:
    """Run ``train_tokenizer_job`` and return the vocabulary it has stored (or
    reused): token_id, token and kind, one row per token."""
    out_dir = out_dir or work_dir(spark, "trained-model")
    run = train_tokenizer_job(spark, data_dir, vocab_size, min_frequency, out_dir).first()
    return spark.read.parquet(f"{out_dir.rstrip('/')}/run-{run['run_id']}/vocab")


# ------------------------------------------------------ encode and decode

def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    codec = E.Codec(stored_model(spark, data_dir))
    docs = read(spark, data_dir, "web_docs").filter(F.col("text").isNotNull()).select("doc_id", "text")
    return codec.encode(docs, "text", ["doc_id"], spread_by=["doc_id"]).select("doc_id", "ids", "n_tokens")


def decode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    codec = E.Codec(stored_model(spark, data_dir))
    seqs = read(spark, data_dir, "token_seqs")
    return seqs.select("doc_id", codec.decode(F.col("ids")).alias("text"), codec.raw_bytes(F.col("ids")).alias("n_bytes"))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    codec = E.Codec(stored_model(spark, data_dir))
    return codec.explode_tokens(read(spark, data_dir, "token_seqs"), ["doc_id"])


def split_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    codec = E.Codec(stored_model(spark, data_dir))
    texts = read(spark, data_dir, "eval_texts")
    return texts.select("case_id", F.posexplode(codec.segments(F.col("text"))).alias("seg", "s")).select(
        "case_id", F.col("seg").cast("int"), F.col("s.text").alias("text"), F.col("s.special_id").cast("int").alias("special_id"))


def _encoded_eval(spark, data_dir, model=None):
    codec = E.Codec(model or stored_model(spark, data_dir))
    texts = read(spark, data_dir, "eval_texts")
    enc = codec.encode(texts, "text", ["case_id", "kind", "text"])
    return codec, enc


def roundtrip_audit(spark: SparkSession, data_dir: str, model: MS.Model | None = None) -> DataFrame:
    codec, enc = _encoded_eval(spark, data_dir, model)
    ok = codec.decode(F.col("ids")) == F.col("text")
    return enc.groupBy("kind").agg(F.count(F.lit(1)).alias("docs"), F.count_if(ok).alias("passed"),
                                   F.count_if(~ok).alias("failed"))


def compression_report(spark: SparkSession, data_dir: str, threshold: float = 5.0,
                       model: MS.Model | None = None) -> DataFrame:
    _, enc = _encoded_eval(spark, data_dir, model)
    agg = enc.groupBy("kind").agg(F.sum(F.length("text")).cast("long").alias("chars"),
                                  F.sum("n_tokens").cast("long").alias("tokens"))
    cpt = F.when(F.col("tokens") > 0, F.col("chars") / F.col("tokens")).cast("double")
    return agg.withColumn("chars_per_token", cpt).withColumn("below_threshold", F.col("chars_per_token") < threshold)


def _ascii_digits(text: str) -> Column:
    return F.regexp_count(F.col(text), F.lit("[0-9]")).cast("long")


def _digit_tokens(codec: E.Codec) -> tuple[Column, Column]:
    """Tokens that are one digit, and tokens that join a digit to anything else."""
    return (codec.count_tokens(F.col("ids"), lambda t: len(t) == 1 and t in string.digits),
            codec.count_tokens(F.col("ids"), lambda t: len(t) > 1 and any(c in string.digits for c in t)))


def digit_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    codec = E.Codec(stored_model(spark, data_dir))
    docs = read(spark, data_dir, "web_docs").filter(F.col("text").isNotNull()).select(
        "doc_id", "text", _ascii_digits("text").alias("ascii_digits"))
    enc = codec.encode(docs, "text", ["doc_id", "ascii_digits"], spread_by=["doc_id"])
    d, m = _digit_tokens(codec)
    return enc.select("doc_id", "ascii_digits", d.alias("digit_tokens"), m.alias("mixed_tokens"))


def verify(model: MS.Model, texts: DataFrame) -> DataFrame:
    """Ids, round trip, digit isolation, reserved ids and compression of each of
    ``texts`` (case_id, kind, text) under any model."""
    codec = E.Codec(model)
    enc = codec.encode(texts, "text", ["case_id", "kind", "text"])
    d, m = _digit_tokens(codec)
    return enc.select(
        "case_id", "kind", "ids", "n_tokens",
        (codec.decode(F.col("ids")) == F.col("text")).alias("roundtrip_ok"),
        ((m == 0) & (d == _ascii_digits("text"))).alias("digits_isolated"),
        F.filter("ids", lambda i: (i >= 0) & (i < len(P.SPECIAL_TOKENS))).alias("special_ids"),
        F.when(F.col("n_tokens") > 0, F.length("text") / F.col("n_tokens")).cast("double").alias("chars_per_token"))


def verify_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     model: MS.Model | None = None) -> DataFrame:
    """Verify a model, by default the one stored with the tables, on every fixed
    string; the report is written as a table."""
    report = verify(model or stored_model(spark, data_dir), read(spark, data_dir, "eval_texts")).drop("ids")
    out_dir = out_dir or work_dir(spark, "verify-report")
    report.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def special_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = read(spark, data_dir, "tok_vocab")
    markers = spark.createDataFrame([(m,) for m in P.AUDIT_MARKERS], "marker string")
    found = markers.join(F.broadcast(vocab.select(F.col("token").alias("marker"), "token_id", "kind")), "marker", "left")
    ids = [r["token_id"] for r in found.select("token_id").collect() if r["token_id"] is not None]
    seqs = read(spark, data_dir, "token_seqs")
    counts = (seqs.select(F.explode("ids").alias("token_id")).filter(F.col("token_id").isin(ids))
              .groupBy("token_id").agg(F.count(F.lit(1)).alias("occurrences")))
    size = vocab.count()
    return found.join(counts, "token_id", "left").select(
        "marker", F.col("token_id").cast("int"), F.coalesce(F.col("kind") == "special", F.lit(False)).alias("is_special"),
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"), F.lit(size).cast("long").alias("vocab_size"))


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = read(spark, data_dir, "tok_vocab").select("token_id", "kind")
    per_doc = (read(spark, data_dir, "token_seqs").select("doc_id", F.explode("ids").alias("token_id"))
               .groupBy("doc_id", "token_id").agg(F.count(F.lit(1)).alias("n")))
    per_tok = per_doc.groupBy("token_id").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("docs"))
    return vocab.join(per_tok, "token_id", "left").select(
        F.col("token_id").cast("int"), "kind", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("docs", F.lit(0)).cast("long").alias("docs"))


def encode_training_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           mixed: DataFrame | None = None, model: MS.Model | None = None) -> DataFrame:
    """Encode the whole mixed corpus and write the ids.  ``mixed`` is a stored mix,
    ``model`` any model; by default the corpus is mixed anew and the model is the one
    stored with the tables."""
    codec = E.Codec(model or stored_model(spark, data_dir))
    mixed = mixed if mixed is not None else mixed_corpus(spark, data_dir)
    enc = codec.encode(mixed, "text", ["slot", "domain", "seq"], spread_by=["slot"])
    out_dir = out_dir or work_dir(spark, "encoded-corpus")
    enc.select("slot", "domain", "seq", "ids", "n_tokens").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _compression_by_domain(codec: E.Codec, docs: DataFrame) -> DataFrame:
    docs = docs.select("domain", "seq", "text", F.length("text").alias("chars"), F.octet_length("text").alias("bytes"))
    enc = codec.encode(docs, "text", ["domain", "chars", "bytes"], spread_by=["domain", "seq"])
    agg = enc.groupBy("domain").agg(F.count(F.lit(1)).alias("docs"), F.sum("chars").cast("long").alias("chars"),
                                    F.sum("bytes").cast("long").alias("bytes"),
                                    F.sum("n_tokens").cast("long").alias("tokens"))
    pos = F.col("tokens") > 0
    return agg.select("domain", "docs", "chars", "bytes", "tokens",
                      F.when(pos, F.col("chars") / F.col("tokens")).cast("double").alias("chars_per_token"),
                      F.when(pos, F.col("bytes") / F.col("tokens")).cast("double").alias("bytes_per_token"))


def compression_by_domain(spark: SparkSession, data_dir: str, mixed: DataFrame | None = None,
                          model: MS.Model | None = None) -> DataFrame:
    """Characters, bytes and tokens per domain of the mixed corpus (``mixed`` and
    ``model`` as for ``encode_training_corpus``)."""
    codec = E.Codec(model or stored_model(spark, data_dir))
    return _compression_by_domain(codec, mixed if mixed is not None else mixed_corpus(spark, data_dir))


def vocab_size_curve(spark: SparkSession, data_dir: str, mixed: DataFrame | None = None,
                     model: MS.Model | None = None) -> DataFrame:
    """Tokens of the mixed corpus at every smaller vocabulary size, one row for each
    merge (``mixed`` and ``model`` as for ``encode_training_corpus``).

    A shorter merge list stops where the full one would go on, since merges of a
    token rank after the merge that makes it.  So each distinct pre-token is encoded
    once, and the merges applied are counted by rank."""
    model = model or stored_model(spark, data_dir)
    codec = E.Codec(model)
    mixed = mixed if mixed is not None else build_training_corpus(spark, data_dir)
    units = (mixed.select(F.explode(codec.units(F.col("text"))).alias("u")).groupBy("u.sid", "u.piece")
             .agg(F.count(F.lit(1)).alias("freq")))
    # Rank -1 stands for the tokens before any merge.
    applied = codec.count_merges(units).groupBy("merge_rank").agg(F.sum("tokens").alias("tokens"))
    ranks = model.merges.select("merge_rank").union(spark.createDataFrame([(-1,)], "merge_rank int"))
    upto = Window.orderBy("merge_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # as many rows as merges
    chars = mixed.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars"))
    base = model.vocab.filter(F.col("kind").isin("special", "byte")).agg(F.count(F.lit(1)).alias("base"))
    curve = ranks.join(applied, "merge_rank", "left").select(
        "merge_rank", F.sum(F.coalesce("tokens", F.lit(0))).over(upto).cast("long").alias("tokens"))
    # Both others are single rows.
    return curve.filter("merge_rank >= 0").join(F.broadcast(chars)).join(F.broadcast(base)).select(
        "merge_rank", (F.col("base") + F.col("merge_rank") + 1).cast("long").alias("vocab_size"), "tokens",
        F.when(F.col("tokens") > 0, F.col("chars") / F.col("tokens")).cast("double").alias("chars_per_token"))


def held_out_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression of the stored tokenizer on held-out text: every cleaned,
    eligible source document that the mix did not admit, per domain.

    The admitted keys are removed with an anti join on ``(domain, seq)``;
    Spark sizes that join at run time (the admitted side is bounded by the
    byte budget, the eligible side grows with the sources)."""
    spec = load_spec(spark, data_dir)
    eligible = union_sources(spark, data_dir, spec).select("domain", "seq", "text")
    admitted = mixed_corpus(spark, data_dir).select("domain", "seq")
    held_out = eligible.join(admitted, ["domain", "seq"], "left_anti")
    return _compression_by_domain(E.Codec(stored_model(spark, data_dir)), held_out)


# ------------------------------------------------ SQL statements of results
# DuckDB SQL over the tables registered as views under their own names.

TOKEN_FREQUENCY_SQL = """
WITH per_doc AS (
  SELECT doc_id, id AS token_id, count(*) AS n
  FROM (SELECT doc_id, unnest(ids) AS id FROM token_seqs) GROUP BY doc_id, id
), per_tok AS (
  SELECT token_id, sum(n) AS occurrences, count(*) AS docs FROM per_doc GROUP BY token_id
)
SELECT v.token_id, v.kind, CAST(coalesce(p.occurrences, 0) AS BIGINT) AS occurrences,
       CAST(coalesce(p.docs, 0) AS BIGINT) AS docs
FROM tok_vocab v LEFT JOIN per_tok p USING (token_id)
"""

SPECIAL_TOKEN_AUDIT_SQL = """
WITH markers(marker) AS (VALUES ('<|endoftext|>'), ('<|pad|>'), ('<|unk|>'), ('<think>'), ('</think>'),
                                ('<scratchpad>'), ('<verify>'), ('</verify>'), ('</scratchpad>')),
found AS (SELECT m.marker, v.token_id, v.kind FROM markers m LEFT JOIN tok_vocab v ON v.token = m.marker),
ids AS (SELECT unnest(ids) AS token_id FROM token_seqs),
counts AS (SELECT token_id, count(*) AS occurrences FROM ids GROUP BY token_id)
SELECT f.marker, f.token_id, coalesce(f.kind = 'special', false) AS is_special,
       CAST(coalesce(c.occurrences, 0) AS BIGINT) AS occurrences,
       (SELECT count(*) FROM tok_vocab) AS vocab_size
FROM found f LEFT JOIN counts c ON c.token_id = f.token_id
"""

LOOKUP_TOKEN_IDS_SQL = """
WITH sides AS (
  SELECT merge_rank, 'left' AS side, left_token AS token FROM tok_merges
  UNION ALL SELECT merge_rank, 'right', right_token FROM tok_merges
)
SELECT s.merge_rank, s.side, s.token, CAST(coalesce(v.token_id, 2) AS INTEGER) AS token_id,
       v.token_id IS NOT NULL AS found
FROM sides s LEFT JOIN tok_vocab v ON v.token = s.token
"""

READ_MODEL_SQL = """
SELECT m.merge_rank, l.token_id AS left_id, r.token_id AS right_id, n.token_id AS new_id
FROM tok_merges m
LEFT JOIN tok_vocab l ON l.token = m.left_token
LEFT JOIN tok_vocab r ON r.token = m.right_token
LEFT JOIN tok_vocab n ON n.token = m.left_token || m.right_token
"""

FIT_OR_LOAD_MODEL_SQL = """
WITH f AS (
  SELECT fingerprint FROM model_runs
  ORDER BY status = 'complete' DESC, ended_at DESC NULLS LAST, run_id DESC LIMIT 1
), best AS (
  SELECT max_by(run_id, (ended_at, run_id)) AS reuse_run_id
  FROM model_runs WHERE status = 'complete' AND fingerprint = (SELECT fingerprint FROM f)
)
SELECT (SELECT fingerprint FROM f) AS fingerprint, reuse_run_id,
       CASE WHEN reuse_run_id IS NOT NULL THEN 'reuse' ELSE 'train' END AS action
FROM best
"""
