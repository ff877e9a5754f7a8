"""Training a tokenizer from arriving documents without keeping them.

What training needs from a corpus is how often each pre-token occurs.  Each batch of
the stream admits documents within the byte budgets and adds the counts of their
pre-tokens, in a table of its own that a repeated batch overwrites.  The texts are
held while their batch is worked on and never written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenloom.functions import text as T
from tokenloom.operators.mix import MixSpec
from tokenloom.operators.segment import count_pretokens
from tokenloom.streaming.admission import StreamPaths, admit_batch, eligible, read_arrivals, start

COUNTS = "pretokens"


def count_batch(batch: DataFrame, batch_id: int, spec: MixSpec, targets: dict, paths: StreamPaths) -> None:
    """Admit a batch's documents and store how often their pre-tokens occur."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # so the stream's own state is updated once
    try:
        admit_batch(batch.drop("clean"), batch_id, spec, targets, paths)
        admitted = batch.sparkSession.read.parquet(f"{paths.admitted}/batch_id={batch_id}").select("event_id")
        words = count_pretokens(batch.join(admitted, "event_id", "left_semi"), "clean")
        words.select("word", "freq").write.mode("overwrite").parquet(f"{paths.out_dir}/{COUNTS}/batch_id={batch_id}")
    finally:
        batch.unpersist()


def start_counting(spark: SparkSession, source_dir: str, spec: MixSpec, total_bytes: int, paths: StreamPaths,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the pre-tokens of documents that arrive in ``source_dir``, as far as the
    budgets of ``total_bytes`` admit them."""
    targets = spec.targets(total_bytes)
    rows = eligible(read_arrivals(spark, source_dir, files_per_trigger), spec, T.clean_text(F.col("text")).alias("clean"))
    return start(rows, lambda df, n: count_batch(df, n, spec, targets, paths), paths)


def counted_words(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Frequency of each pre-token over all batches so far."""
    batches = spark.read.schema("word string, freq long, batch_id long").parquet(f"{paths.out_dir}/{COUNTS}")
    return batches.groupBy("word").agg(F.sum("freq").alias("freq"))
