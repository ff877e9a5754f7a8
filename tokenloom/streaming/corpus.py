"""The mixed training corpus from a stream of arriving documents.

Batch mixing takes documents by their keys, the stream brings them by arrival, so a
late document may push out earlier ones.  What it can't do is let in a document beyond
the point where a budget was once full.  The stream therefore keeps, for each language
or domain, the bytes so far and the key where its budget ends; documents beyond that
are dropped as they arrive.  Once the stream has ended, the batch rules settle which of
the kept ones belong to the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenloom.functions import text as T
from tokenloom.operators import mix as M
from tokenloom.operators.prefix import running_totals
from tokenloom.session import checkpoint_root, work_dir
from tokenloom.streaming.admission import StreamPaths, eligible, read_arrivals, start

KEPT, TOTALS = "kept", "totals"
TOTALS_SCHEMA = "domain string, stratum_rank int, bytes long, last long"
DOC_SCHEMA = ("domain string, stratum string, stratum_rank int, seq long, event_id long, text string, score double, "
              "n_bytes long, batch_id long")


def keep_batch(batch: DataFrame, batch_id: int, spec: M.MixSpec, total_bytes: int, paths: StreamPaths) -> None:
    """Store a batch's documents that a budget may still admit, then the totals and
    the end of each budget.  Both are overwritten if the batch comes again."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    kept = f"{paths.out_dir}/{KEPT}/batch_id={batch_id}"
    if batch_id:
        # One row for each language and domain.
        before = spark.read.schema(TOTALS_SCHEMA).parquet(f"{paths.out_dir}/{TOTALS}/batch_id={batch_id - 1}")
        batch = (batch.join(F.broadcast(before), M.GROUP, "left")
                 .filter(F.col("last").isNull() | (F.col("seq") <= F.col("last"))).drop("bytes", "last"))
    batch.write.mode("overwrite").parquet(kept)
    budgets = {d.domain: (spec.quotas if d.strata else spec.targets)(total_bytes)[d.domain] for d in spec.domains}
    keys = _kept(spark, paths, batch_id).select(*M.GROUP, "seq", "event_id", "n_bytes")
    sums = running_totals(keys, M.GROUP, "seq", "n_bytes", tie_cols=["event_id"])
    # The document that crosses a budget stays: a soft quota includes it.
    over = F.min(F.when(F.col("cum") >= M.by_domain(budgets), F.col("seq")))
    (sums.groupBy(*M.GROUP).agg(F.sum("n_bytes").alias("bytes"), over.alias("last"))
     .write.mode("overwrite").parquet(f"{paths.out_dir}/{TOTALS}/batch_id={batch_id}"))


def _kept(spark: SparkSession, paths: StreamPaths, upto: int | None = None) -> DataFrame:
    rows = spark.read.schema(DOC_SCHEMA).parquet(f"{paths.out_dir}/{KEPT}")
    return rows if upto is None else rows.filter(F.col("batch_id") <= upto)


def start_corpus(spark: SparkSession, source_dir: str, spec: M.MixSpec, total_bytes: int, paths: StreamPaths,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Gather the documents for a mixed corpus of ``total_bytes`` as they arrive."""
    rank = F.lit(0)
    for d in spec.domains:
        if d.strata:
            place = F.array_position(F.array(*map(F.lit, d.strata)), F.col("stratum")) - 1
            rank = F.when(F.col("source") == d.domain, place).otherwise(rank)
    named = F.when(rank.isNotNull() & F.col("source").isin([d.domain for d in spec.domains if d.strata]), F.col("stratum")) \
        .otherwise(F.col("source"))
    rows = eligible(read_arrivals(spark, source_dir, files_per_trigger), spec, named.alias("stratum"),
                    rank.cast("int").alias("stratum_rank"), T.clean_text(F.col("text")).alias("clean"), "score")
    docs = rows.select("domain", "stratum", "stratum_rank", F.col("doc_id").alias("seq"), "event_id",
                       F.col("clean").alias("text"), "score", "n_bytes")
    return start(docs, lambda df, n: keep_batch(df, n, spec, total_bytes, paths), paths)


def settled_corpus(spark: SparkSession, paths: StreamPaths, spec: M.MixSpec, total_bytes: int,
                   out_dir: str | None = None) -> DataFrame:
    """The mixed corpus of all documents so far, written as a table: the rows that
    batch mixing gives for them.  Documents that share a key follow each other by
    event."""
    kept = _kept(spark, paths)
    # Places instead of keys, so that each document has its own.
    order = running_totals(kept.select(*M.GROUP, "seq", "event_id", "n_bytes"), M.GROUP, "seq", "n_bytes",
                           tie_cols=["event_id"], idx_col="place").select("event_id", "place")
    docs = kept.join(order, "event_id").select(
        "domain", "stratum", "stratum_rank", F.col("place").alias("seq"), F.struct("seq", "text").alias("text"), "score", "n_bytes")
    mixed = M.mix_corpus(docs, spec, total_bytes)
    out_dir = out_dir or work_dir(spark, "streamed-corpus")
    mixed.select("slot", "domain", "stratum", "text.seq", "text.text", "n_bytes", "cum_bytes").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
