"""From raw documents to training tokens, in five stages.

Each stage gets what the one before kept, written as Parquet.  All take any further
columns along, whatever their names.  Rows that repeat a document fare like it, and
an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.llm import byte_pairs
from tokenloom.llm.decontaminate import drop_contaminated
from tokenloom.llm.jaccard_join import keep_one_of_each
from tokenloom.llm.language_id import identify, learn_languages
from tokenloom.llm.quality import learn_quality, score_quality
from tokenloom.llm.queries import table, tokenizer_file
from tokenloom.llm.tables import stored


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, judged by text, with all their
    columns, whatever names the judge gives to its own."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    kept = judge(docs.select("text", rest))
    return kept.select(*["text" if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns])


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters, of which one language holds half of the words.  Null
    and empty texts go."""
    model = learn_languages(docs)
    return _kept(docs, lambda rows: identify(rows, model).where("lang_pred != 'und' and score >= 0.5"))


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled ones show to be good with a chance of 0.3 or more.
    Without labels, all stay; null texts are judged as empty ones."""
    model = learn_quality(docs, table(spark, data_dir, "labels"))
    return _kept(docs, lambda rows: score_quality(rows, model).where("score >= 0.3"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles:
    the one with the smallest doc_id.  Texts without words stay."""
    return keep_one_of_each(docs, k=5, percent=80)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.  Null and empty texts hold none."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document; intact tells that they give back its text.  A null
    text has none."""
    encoded = byte_pairs.encode_and_decode(docs.select("doc_id", "text", "lang", "source"), tokenizer_file())
    return encoded.select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
