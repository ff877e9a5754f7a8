"""Reading an ordered corpus only as far as its byte budgets reach.

How large a document is shows only once its text is read and cleaned.  Documents are
therefore measured in growing ranges of the order key, all sources together, until
every group has more bytes than its budget can take.  Later documents are never read:
the ranges are filters on the key, by which Parquet skips row groups.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.session import work_dir

#: Assumed for the first range; the sizes found there set the next ones.
BYTES_A_DOCUMENT = 1000
#: How much further than so far a range may reach.
MOST_GROWTH = 8


@dataclass(frozen=True)
class Extent:
    """The order keys of a source: the smallest, the largest, and how many."""
    first: int
    last: int
    rows: int


def key_extent(spark: SparkSession, path: str, key: str) -> Extent | None:
    """The extent of a Parquet table's key, from the file footers alone; None
    for an empty table."""
    reader = spark.newSession()  # with settings of its own
    reader.conf.set("spark.sql.sources.useV1SourceList", "")
    reader.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    first, last, rows = reader.read.parquet(path).agg(F.min(key), F.max(key), F.count("*")).first()
    return None if first is None else Extent(first, last, rows)


def measure_within(docs: DataFrame, columns: list[str], enough: Mapping[str, int],
                   groups: Mapping[str, tuple[str, ...]], extents: Mapping[str, Extent]) -> DataFrame:
    """``columns`` of the documents of each domain in key order, at least until each
    of its ``groups`` (strata) has more than ``enough`` bytes.

    ``docs`` has domain, stratum, seq and n_bytes.  A stratum that never gets there
    is read to its end; one that is done is left out of further ranges.  Domains
    without an extent have no rows.
    """
    spark = docs.sparkSession
    folder, paths = work_dir(spark, "measured"), []
    found = {(d, s): 0 for d in extents for s in groups[d]}
    reached = {d: e.first - 1 for d, e in extents.items()}
    step = {}
    for d, e in extents.items():
        rows = enough[d] * len(groups[d]) / BYTES_A_DOCUMENT + 1
        step[d] = int((e.last - e.first + 1) * min(1, rows / e.rows)) + 1
    while True:
        wanted, begun = F.lit(False), {}
        for d, e in extents.items():
            left = [s for s in groups[d] if found[d, s] <= enough[d]]
            if left and reached[d] < e.last:
                end = min(e.last, reached[d] + step[d])
                mine = (F.col("domain") == d) & (F.col("seq") > reached[d]) & (F.col("seq") <= end)
                wanted = wanted | (mine & F.col("stratum").isin(left) if len(groups[d]) > 1 else mine)
                begun[d], reached[d] = left, end
        if not begun and paths:
            return spark.read.schema(docs.select(*columns).schema).parquet(*paths)
        paths.append(f"{folder}/range-{len(paths)}")
        docs.filter(wanted).select(*columns).write.parquet(paths[-1])
        if not begun:
            continue
        sizes = spark.read.parquet(paths[-1]).groupBy("domain", "stratum").agg(F.sum("n_bytes").alias("n")).collect()
        for r in sizes:
            found[r.domain, r.stratum] += r.n
        for d, left in begun.items():
            so_far = reached[d] - extents[d].first + 1
            missing = [(enough[d] - found[d, s]) / found[d, s] if found[d, s] else MOST_GROWTH for s in left]
            step[d] = int(so_far * min(MOST_GROWTH, max(0.1, 1.1 * max(missing)))) + 1
