"""Running totals over an ordered key without a single-task window.

A window ``partitionBy(group).orderBy(key)`` sends a whole group to one
task; with one domain holding a third of the corpus that task is the job.
Instead rows are range-partitioned by group and key, with borders that Spark
samples from the keys themselves, so partitions are of similar size however
the keys are spread:

1. each partition's rows are marked with its number, their bucket, and stored;
2. a partial/final aggregate per (group, bucket) gives bucket totals, a table
   of about as many rows as there are partitions;
3. a window over that small table gives each bucket's offset (bytes and rows
   before it), and drops buckets that a budget rule can never reach;
4. the row-level window runs per (group, bucket), adding the bucket offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tokenloom.session import checkpoint_root


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    cum_col: str = "cum",
    idx_col: str = "idx",
    live: Callable[[Column, Column], Column] | None = None,
    tie_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum ``cum_col`` of ``value_col`` and the
    zero-based position ``idx_col`` of each row within its group, in
    ``(order_col, *tie_cols)`` order.

    ``df`` is stored once, so it should hold keys and sizes, not text.  Keys
    may be of any type that Spark can order.  Group columns are never null.

    ``live(offset, is_first)`` may name the buckets worth computing, given
    the bytes before a bucket and whether it is the group's first bucket;
    rows of other buckets are dropped before the row-level window.  Budget
    rules are monotone in the offset, so live buckets form a prefix.

    ``partitions`` fixes the number of buckets; by default Spark chooses it as
    for any shuffle.
    """
    place = [*group_cols, "_bucket"]
    order = [order_col, *tie_cols]
    checkpoint_root(df.sparkSession)
    # Borders are sampled anew each time the plan runs; a checkpoint fixes them.
    number = [] if partitions is None else [partitions]
    keyed = (df.repartitionByRange(*number, *group_cols, *order)
             .withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True))

    totals = keyed.groupBy(*place).agg(F.sum(value_col).alias("_bsum"), F.count(F.lit(1)).alias("_bcnt"))
    in_order = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *place,
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).cast("long").alias("_boff"),
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).cast("long").alias("_roff"),
        (F.row_number().over(in_order) == 1).alias("_first"),
    )
    if live is not None:
        offsets = offsets.filter(live(F.col("_boff"), F.col("_first")))

    within = Window.partitionBy(*place).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.join(offsets.drop("_first"), place).select(
        *df.columns,
        (F.col("_boff") + F.coalesce(F.sum(value_col).over(running), F.lit(0))).cast("long").alias(cum_col),
        (F.col("_roff") + F.row_number().over(within) - 1).cast("long").alias(idx_col),
    )
