"""Training shards that all hold the corpus's mixture of sources.

Rows of each source are shuffled by a seeded hash and numbered.  A row's number
divided by its source's size says how far through the source it stands.  Sorted
by that fraction, every stretch of the corpus holds each source in proportion;
equal stretches are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenloom.llm.tables import stored

BIN_ROWS = 65536


def _numbered(rows: DataFrame, group: str, total: str, at: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``at``, then ``order``.

    ``at`` is spread evenly over 0 to 1, so equal bins of it hold about
    ``BIN_ROWS`` rows each.  Bins are sorted on their own, whatever the size of
    the group, and start after the rows of the bins before.
    """
    bins = F.ceil(F.col(total) / BIN_ROWS)
    rows = rows.withColumn("at", at).withColumn("bin", F.least(F.floor(F.col("at") * bins), bins - 1))
    before = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "bin").count().select(
        group, "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy(group, "bin").orderBy("at", *order)
    # Dealt out by bin too: a join by group alone would leave a large group in one task.
    return (rows.repartition(group, "bin").withColumn("own", F.row_number().over(own) - 1).join(starts, [group, "bin"])
            .withColumn(name, F.col("start") + F.col("own")).drop("start", "own", "bin", "at"))


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 1) -> DataFrame:
    """Give every document a shard from 0 and a slot in it.

    ``docs`` needs doc_id, text and source; other columns are ignored.  Returns
    doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, source, shard and
    slot.  Shards differ by one document at most, and slots have no gaps.
    Rows without a source are a source of their own.  A null text counts as
    empty.  Repeated rows each get a slot.  The same rows and seed give the same
    shards, however the table is partitioned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("kind", F.xxhash64("source"))
        .withColumn("mixed", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size", "kind")), "shard-rows")
    kinds = rows.groupBy("kind").agg(F.count("*").alias("of_kind"))
    total = rows.count()
    rows = _numbered(rows.join(kinds, "kind"), "kind", "of_kind", F.col("mixed") / 2.0**64 + 0.5,
                     ["mixed", "doc_id", "text_crc32"], "rank")
    rows = _numbered(rows.withColumn("all", F.lit(0)).withColumn("total", F.lit(total)), "all", "total",
                     (F.col("rank") + 0.5) / F.col("of_kind"), ["kind", "rank"], "place")
    shard = F.expr(f"place * {shards} div total")
    return rows.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "source", "shard",
        F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 24, seed: int = 1) -> None:
    """Write whole documents, which need unique doc_ids, to one folder for each
    shard (``shard=0`` and on), with their slot."""
    places = assign_shards(docs, shards, seed).select("doc_id", "shard", "slot")
    docs.drop("shard", "slot").join(places, "doc_id").write.partitionBy("shard").parquet(path)
