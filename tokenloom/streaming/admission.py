"""Budgeted admission of a document stream (Structured Streaming).

Arrivals are read with ``readStream``; redelivered events (identical rows)
are dropped by event id, however late they come; the ids seen so far live in
the query checkpoint.  Each micro-batch is cleaned and filtered like the batch
mix, then admitted per domain in arrival order ``(arrived_at, event_id)``:
a document is admitted while the domain's running byte sum stays within its
target, and the first overflow closes the domain for good.

Domain state (bytes, rows, closed flag) is a tiny table written per batch
id next to the admitted rows, and both are overwritten by batch id, so a
replayed micro-batch writes nothing twice and a restart from the checkpoint
resumes from the last committed state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tokenloom.functions import text as T
from tokenloom.operators.mix import MixSpec, by_domain
from tokenloom.operators.prefix import running_totals
from tokenloom.session import checkpoint_root
from tokenloom.sources.corpora import score_passes

ARRIVAL_SCHEMA = ("event_id long, arrived_at timestamp, produced_at timestamp, source string, "
                  "stratum string, doc_id long, text string, score double")
SOURCE_TO_DOMAIN = {"math": "math", "code": "code", "english": "english"}


@dataclass(frozen=True)
class StreamPaths:
    out_dir: str
    checkpoint: str

    @property
    def admitted(self) -> str:
        return f"{self.out_dir}/admitted"

    @property
    def state(self) -> str:
        return f"{self.out_dir}/domain_state"


def eligible(df: DataFrame, spec: MixSpec, *keep: str | Column) -> DataFrame:
    """Cleaned, filtered arrivals with ``domain`` and ``n_bytes`` (no per-stratum
    quota), and further columns."""
    domain = by_domain(SOURCE_TO_DOMAIN, col="source")
    ok = T.keep_clean(F.col("text"))
    for d in spec.domains:
        rule = F.lit(True)
        if d.strata:
            rule = rule & F.col("stratum").isin(list(d.strata))
        if d.min_score is not None:
            rule = rule & F.coalesce(score_passes(F.col("score"), d.min_score), F.lit(False))
        if d.min_chars is not None:
            rule = rule & (F.length(T.stripped(T.clean_text(F.col("text")))) >= d.min_chars)
        ok = ok & (~(domain == F.lit(d.domain)) | rule)
    return df.filter(domain.isNotNull() & ok).select(
        domain.alias("domain"), "doc_id", "event_id", "arrived_at",
        T.utf8_bytes(T.clean_text(F.col("text"))).alias("n_bytes"), *keep)


def _previous_state(spark: SparkSession, paths: StreamPaths, batch_id: int, spec: MixSpec) -> dict:
    """Bytes, rows and closed flag per domain, as the batch before left them."""
    state = {d.domain: (0, 0, False) for d in spec.domains}
    if batch_id > 0:
        for r in spark.read.parquet(f"{paths.state}/batch_id={batch_id - 1}").collect():
            state[r["domain"]] = (r["bytes"], r["rows"], r["closed"])
    return state


def admit_batch(batch: DataFrame, batch_id: int, spec: MixSpec, targets: dict, paths: StreamPaths) -> None:
    """Admit one micro-batch given the state left by earlier batches."""
    spark = batch.sparkSession
    prev = _previous_state(spark, paths, batch_id, spec)
    base = by_domain({k: v[0] for k, v in prev.items()}, default=0)
    closed_before = by_domain({k: v[2] for k, v in prev.items()}, default=False)
    checkpoint_root(spark)
    # Stored first, so that the stream's own state is updated once a batch.
    arrived = batch.filter(~closed_before).checkpoint(eager=True)
    ordered = running_totals(arrived, ["domain"], "arrived_at", "n_bytes", cum_col="_c", tie_cols=["event_id"])
    cum = (base + F.col("_c")).cast("long")
    target = by_domain(targets)
    scored = ordered.select("domain", "doc_id", "event_id", "n_bytes", cum.alias("cum_bytes"),
                            (cum <= target).alias("_in"), (cum > target).alias("_over"))
    admitted = scored.filter("_in").drop("_in", "_over").withColumn("batch_id", F.lit(batch_id).cast("long"))
    admitted.write.mode("overwrite").parquet(f"{paths.admitted}/batch_id={batch_id}")
    summary = {r["domain"]: r for r in scored.groupBy("domain").agg(
        F.sum(F.when(F.col("_in"), F.col("n_bytes")).otherwise(0)).alias("b"),
        F.count_if("_in").alias("n"), F.max("_over").alias("o")).collect()}
    state_rows = []
    for d in spec.domains:
        b, n, closed = prev[d.domain]
        s = summary.get(d.domain)
        if s is not None:
            b, n, closed = b + (s["b"] or 0), n + s["n"], closed or bool(s["o"])
        state_rows.append((d.domain, int(b), int(n), bool(closed), int(batch_id)))
    spark.createDataFrame(state_rows, "domain string, bytes long, rows long, closed boolean, batch_id long") \
        .drop("batch_id").write.mode("overwrite").parquet(f"{paths.state}/batch_id={batch_id}")


def read_arrivals(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arrivals as a stream of Parquet files, each event once however late it is
    delivered again.  By default all new files are one batch."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir).dropDuplicates(["event_id"])


def start(rows: DataFrame, handle: Callable[[DataFrame, int], None], paths: StreamPaths) -> StreamingQuery:
    """Pass each batch of a stream on with its number, until no files are left; a
    later start goes on from the checkpoint."""
    return (rows.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True).start())


def start_admission(spark: SparkSession, source_dir: str, spec: MixSpec, total_bytes: int, paths: StreamPaths,
                    files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the admission stream over Parquet files arriving in
    ``source_dir``; runs until the available files are processed."""
    targets = spec.targets(total_bytes)
    rows = eligible(read_arrivals(spark, source_dir, files_per_trigger), spec)
    return start(rows, lambda df, n: admit_batch(df, n, spec, targets, paths), paths)


def admitted_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.admitted).select("domain", "doc_id", "event_id", "n_bytes", "cum_bytes")


def domain_totals(spark: SparkSession, paths: StreamPaths, spec: MixSpec, total_bytes: int) -> DataFrame:
    """Final rows, bytes, target and closed flag per domain."""
    targets = spec.targets(total_bytes)
    st = spark.read.parquet(paths.state)
    latest = st.groupBy("domain").agg(F.max_by(F.struct("bytes", "rows", "closed"), "batch_id").alias("s"))
    doms = spark.createDataFrame([(d.domain, targets[d.domain]) for d in spec.domains], "domain string, target_bytes long")
    return doms.join(latest, "domain", "left").select(
        "domain", F.coalesce("s.rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("s.bytes", F.lit(0)).cast("long").alias("bytes"), "target_bytes",
        F.coalesce("s.closed", F.lit(False)).alias("closed"))


def arrival_lag(arrivals: DataFrame) -> DataFrame:
    """Per source: distinct events, redeliveries, events that arrive after a
    later-produced document of the same source, and the largest lag.

    An event is out of order when some event with a larger ``doc_id`` arrived
    strictly earlier: the minimum arrival time over larger doc ids is found
    with a two-level suffix minimum (per range of doc ids, then within it),
    so no source is handled by a single task.
    """
    checkpoint_root(arrivals.sparkSession)
    events = arrivals.select("event_id", "source", "doc_id", "arrived_at", "produced_at").dropDuplicates(["event_id"])
    per_source = arrivals.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    # Borders are sampled anew each time the plan runs; a checkpoint fixes them.
    keyed = (events.drop("event_id").repartitionByRange("source", "doc_id").withColumn("_b", F.spark_partition_id())
             .checkpoint(eager=True))
    bmin = keyed.groupBy("source", "_b").agg(F.min("arrived_at").alias("_bmin"))
    later_buckets = Window.partitionBy("source").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = bmin.select("source", "_b", F.min("_bmin").over(later_buckets).alias("_after"))
    # From the largest id down, since Spark carries a minimum on from row to row only in frames
    # that grow; for a frame that shrinks it reads all the rows left again for each row.
    larger = Window.partitionBy("source", "_b").orderBy(F.desc("doc_id")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = keyed.join(suffix, ["source", "_b"]).withColumn(
        "_later", F.least(F.min("arrived_at").over(larger), F.col("_after")))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("produced_at")
    agg = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_later") < F.col("arrived_at")).alias("out_of_order"),
        F.max(lag_us).alias("_lag"))
    return agg.join(per_source, "source").select(
        "source", F.col("events").cast("long"), (F.col("_rows") - F.col("events")).cast("long").alias("redelivered"),
        F.col("out_of_order").cast("long"), F.expr("_lag div 1000000").cast("long").alias("max_lag_seconds"))
