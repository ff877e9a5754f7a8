"""Stored tokenizer models as tables.

A model is three tables: ``vocab (token_id, token, kind)``, ``merges
(merge_rank, left_token, right_token)`` and a one-row settings table.
Writing renders the portable single-file JSON description from the tables
with Spark (sorted ``collect_list``, ``to_json``); the vocabulary and merge
list are bounded by the vocabulary size, a model setting.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions import byte_alphabet as B
from tokenloom.functions import patterns as P


# How a text is cut, as the ``tokenizers`` package states it: pieces, then
# single digits, then bytes.
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": P.PIECE}, "behavior": "Isolated", "invert": False},
    {"type": "Digits", "individual_digits": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
]}


@dataclass
class Model:
    vocab: DataFrame   # token_id int, token string, kind string
    merges: DataFrame  # merge_rank int, left_token string, right_token string


def read_model_tables(spark: SparkSession, vocab_path: str, merges_path: str) -> Model:
    vocab = spark.read.parquet(vocab_path).select(
        F.col("token_id").cast("int"), "token", "kind")
    merges = spark.read.parquet(merges_path).select(
        F.col("merge_rank").cast("int"), "left_token", "right_token")
    return Model(vocab, merges)


def merges_with_ids(model: Model) -> DataFrame:
    """Merges with the ids of both parts and of their concatenation (null
    where a string has no vocabulary entry)."""
    v = model.vocab.select("token", "token_id")
    left = v.withColumnRenamed("token", "left_token").withColumnRenamed("token_id", "left_id")
    right = v.withColumnRenamed("token", "right_token").withColumnRenamed("token_id", "right_id")
    new = v.withColumnRenamed("token", "_cat").withColumnRenamed("token_id", "new_id")
    m = model.merges.withColumn("_cat", F.concat("left_token", "right_token"))
    return (m.join(F.broadcast(left), "left_token", "left")
            .join(F.broadcast(right), "right_token", "left")
            .join(F.broadcast(new), "_cat", "left")
            .select("merge_rank", "left_id", "right_id", "new_id"))


def validate(model: DataFrame | Model) -> DataFrame:
    """One row per rule violation: ``rule, subject``."""
    vocab, merges = model.vocab, model.merges
    spark = vocab.sparkSession
    expected = [(i, t, "special") for i, t in enumerate(P.SPECIAL_TOKENS)]
    expected += [(len(P.SPECIAL_TOKENS) + i, s, "byte") for i, s in enumerate(B.symbols_in_order())]
    exp = spark.createDataFrame(expected, "token_id int, exp_token string, exp_kind string")
    fixed = exp.join(vocab, "token_id", "left").filter(
        ~F.coalesce((F.col("token") == F.col("exp_token")) & (F.col("kind") == F.col("exp_kind")), F.lit(False))
    ).select(F.when(F.col("exp_kind") == "special", F.lit("special_id")).otherwise(F.lit("byte_id")).alias("rule"),
             F.col("token_id").cast("string").alias("subject"))
    dup = vocab.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        F.lit("dup_token").alias("rule"), F.col("token").alias("subject"))
    mn, mx = vocab.agg(F.min("token_id"), F.max("token_id")).first()
    ids = vocab.select("token_id").distinct()
    # The first missing id: 0 when absent, else the smallest present id whose
    # successor (below the largest id) is absent.
    succ = ids.filter(F.col("token_id") < F.lit(mx)).select((F.col("token_id") + 1).alias("token_id"))
    holes = succ.join(ids, "token_id", "left_anti")
    if mn is not None and mn > 0:
        holes = holes.union(spark.createDataFrame([(0,)], "token_id int"))
    first_hole = holes.agg(F.min("token_id").alias("token_id")).filter(F.col("token_id").isNotNull())
    gap = first_hole.select(F.lit("gap_id").alias("rule"), F.col("token_id").cast("string").alias("subject"))
    known = vocab.select("token").distinct()
    parts = merges.select(F.explode(F.array("left_token", "right_token")).alias("token")).distinct()
    missing_part = parts.join(known, "token", "left_anti").select(
        F.lit("merge_part").alias("rule"), F.col("token").alias("subject"))
    cats = merges.select("merge_rank", F.concat("left_token", "right_token").alias("token"))
    missing_result = cats.join(known, "token", "left_anti").select(
        F.lit("merge_result").alias("rule"), F.col("merge_rank").cast("string").alias("subject"))
    return fixed.unionByName(dup).unionByName(gap).unionByName(missing_part).unionByName(missing_result)


def tokenizer_json(model: Model) -> DataFrame:
    """One-row, one-column table holding the portable tokenizer description
    (vocabulary as a token-to-id map, ranked merges, reserved tokens and the
    pre-tokenizer settings), rendered with Spark's JSON writer.

    Vocabulary and merge rows are tagged and unioned so that one aggregate
    builds the whole document."""
    rows = model.vocab.select(
        F.lit("v").alias("tag"), F.col("token_id").alias("n"), "token", "kind",
        F.lit(None).cast("string").alias("left_token"), F.lit(None).cast("string").alias("right_token"),
    ).unionByName(model.merges.select(
        F.lit("m").alias("tag"), F.col("merge_rank").alias("n"), F.lit(None).cast("string").alias("token"),
        F.lit(None).cast("string").alias("kind"), "left_token", "right_token"))
    is_v, is_m, no = F.col("tag") == "v", F.col("tag") == "m", F.lit(False)
    doc = rows.agg(
        F.array_sort(F.collect_list(F.when(is_v, F.struct("n", "token")))).alias("_v"),
        F.array_sort(F.collect_list(F.when(is_m, F.struct("n", "left_token", "right_token")))).alias("_m"),
        F.array_sort(F.collect_list(F.when(is_v & (F.col("kind") == "special"), F.struct(
            F.col("n").alias("id"), F.col("token").alias("content"), no.alias("single_word"), no.alias("lstrip"),
            no.alias("rstrip"), no.alias("normalized"), F.lit(True).alias("special"))))).alias("_s"),
    )
    return doc.select(F.to_json(F.struct(
        F.lit("1.0").alias("version"),
        F.col("_s").alias("added_tokens"),
        F.struct(
            F.lit("BPE").alias("type"),
            F.lit(P.SPECIAL_TOKENS[P.UNK_ID]).alias("unk_token"),
            F.map_from_arrays(F.transform("_v", lambda x: x["token"]),
                              F.transform("_v", lambda x: x["n"])).alias("vocab"),
            F.transform("_m", lambda x: F.array(x["left_token"], x["right_token"])).alias("merges"),
        ).alias("model"),
        F.from_json(F.lit(json.dumps(PRE_TOKENIZER)), F.schema_of_json(F.lit(json.dumps(PRE_TOKENIZER)))).alias("pre_tokenizer"),
        F.struct(F.lit("ByteLevel").alias("type"), no.alias("add_prefix_space"), no.alias("trim_offsets"),
                 no.alias("use_regex")).alias("decoder"),
    )).alias("json"))


# An item of merges is a pair, kept as its JSON text, or "left right".
TOKENIZER_JSON_SCHEMA = (
    "added_tokens array<struct<id:int, content:string, special:boolean>>, "
    "model struct<type:string, unk_token:string, vocab:map<string,int>, merges:array<string>>"
)


def read_tokenizer_json(spark: SparkSession, path: str) -> Model:
    """Load a single-file description of a BPE tokenizer, ours or one saved by
    the ``tokenizers`` package, into vocabulary and merge tables.

    The file is read whole and parsed with ``from_json``; the vocabulary map
    and the ranked merge list are exploded into rows on the executors.  A
    token is ``special`` when the description lists it among the added
    tokens, ``byte`` when it is a single symbol of the byte alphabet, and
    ``merge`` otherwise.
    """
    doc = (spark.read.text(path, wholetext=True)
           .select(F.from_json("value", TOKENIZER_JSON_SCHEMA).alias("d"))
           .select(F.col("d.added_tokens").alias("added"), F.col("d.model.vocab").alias("vocab"),
                   F.col("d.model.merges").alias("merges")))
    special_ids = F.transform(F.filter("added", lambda t: F.coalesce(t["special"], F.lit(True))), lambda t: t["id"])
    # Added tokens may be missing from the vocabulary itself.
    listed = doc.select(special_ids.alias("_sp"), F.explode("vocab").alias("token", "token_id")).union(
        doc.select(special_ids, F.inline(F.transform("added", lambda t: F.struct(t["content"], t["id"]))))).distinct()
    vocab = listed.select(
        F.col("token_id").cast("int").alias("token_id"), "token",
        F.when(F.array_contains("_sp", F.col("token_id")), F.lit("special"))
        .when(F.length("token") == 1, F.lit("byte")).otherwise(F.lit("merge")).alias("kind"))
    pair = F.coalesce(F.when(F.startswith("pair", F.lit('["')), F.from_json("pair", "array<string>")), F.split("pair", " "))
    merges = doc.select(F.posexplode("merges").alias("merge_rank", "pair")).withColumn("pair", pair).select(
        F.col("merge_rank").cast("int").alias("merge_rank"),
        F.col("pair")[0].alias("left_token"), F.col("pair")[1].alias("right_token"))
    return Model(vocab, merges)


def write_model(model: Model, meta: DataFrame, path: str) -> dict:
    """Store vocabulary, merges and the portable JSON under ``path``; the
    settings row is written last so its presence marks a complete model."""
    out = {"vocab": f"{path}/vocab", "merges": f"{path}/merges", "json": f"{path}/tokenizer_json",
           "meta": f"{path}/model_meta"}
    model.vocab.orderBy("token_id").write.mode("overwrite").parquet(out["vocab"])
    model.merges.orderBy("merge_rank").write.mode("overwrite").parquet(out["merges"])
    stored = read_model_tables(model.vocab.sparkSession, out["vocab"], out["merges"])
    tokenizer_json(stored).coalesce(1).write.mode("overwrite").text(out["json"])
    meta.write.mode("overwrite").parquet(out["meta"])
    return out


def shipped_tables(model: Model) -> tuple[list[str], dict[str, int], list[tuple[str, str]]]:
    """Vocabulary and merge list as driver-side lists, for task constants.
    Their size is that of the vocabulary."""
    rows = model.vocab.select("token_id", "token", "kind").collect()
    size = max(r["token_id"] for r in rows) + 1 if rows else 0
    tokens = [None] * size
    kinds = [None] * size
    for r in rows:
        tokens[r["token_id"]] = r["token"]
        kinds[r["token_id"]] = r["kind"]
    merges = [(r["left_token"], r["right_token"]) for r in model.merges.orderBy("merge_rank").collect()]
    return tokens, kinds, merges
