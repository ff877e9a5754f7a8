"""The operators applied to whole tables, one function for each result table.

Every function takes the session and the folder that holds the tables
(``documents.parquet`` and so on).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.llm import byte_pairs
from tokenloom.llm.decontaminate import find_items
from tokenloom.llm.jaccard_join import join_similar
from tokenloom.llm.language_id import identify, learn_languages
from tokenloom.llm.neighbours import search
from tokenloom.llm.personal_data import KINDS, examples, find_personal_data, learn_spans
from tokenloom.llm.quality import learn_quality, score_quality
from tokenloom.llm.shards import assign_shards
from tokenloom.llm.token_alignment import weigh_links
from tokenloom.llm.url_filter import judge_urls
from tokenloom.llm.warc import read_pages, write_archives
from tokenloom.llm.word_model import score_texts
from tokenloom.session import work_dir

#: Hosts (with subdomains) and path prefixes of known standing.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(parts: int) -> Column:
    """The fold of a document, from 0, by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and digests of them and of their text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_pairs.encode_and_decode(docs, tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards that each hold the mixture of sources."""
    placed = assign_shards(table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is, by a model learned from four folds of five."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, docs.where(fold(5) != 1))
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles."""
    return join_similar(table(spark, data_dir, "documents"), k=3, percent=90)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by its address."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "confidence")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to archives and read back through their index."""
    pages, folder = table(spark, data_dir, "pages"), work_dir(spark, "archives")
    archives = write_archives(pages, folder)
    return read_pages(pages.select("page_id", "url"), folder, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where benchmark items stand in documents."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(fold(3) != 1))
    return identify(docs.drop("lang"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of four folds of five."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", "quality")
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document has of each kind, and where."""
    docs = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), learn_spans(examples(spark)))

    def listed(spans: Column) -> Column:
        rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(stated, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    stated = F.filter("spans", lambda s: s["stated"])
    return docs.select("doc_id", *map(count, KINDS), F.sha2(listed(stated), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers share the text of each document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return weigh_links(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file(), pieces)
