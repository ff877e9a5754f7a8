"""Raw corpora as delivered: one folder for each language or crawl.

Every folder has a schema of its own, since deliveries leave out columns that they
have no values for.  A folder that is absent gives no rows and is reported; one that
is there but can't be read fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.operators.mix import MixSpec
from tokenloom.session import folder_names
from tokenloom.sources import corpora as S


def read_deliveries(spark: SparkSession, root: str, spec: MixSpec) -> tuple[DataFrame, DataFrame]:
    """Documents in the common layout, and the absent folders (``source_table,
    folder``).

    A source with strata has a folder for each, ``root/<source table>/<stratum>``, and
    the stratum stands only in that name.  A scored source has any number of folders,
    which are all read.  Others are one folder.  Absent text counts as empty, an
    absent score as 0."""
    scans, absent = [], []
    for d in spec.domains:
        base = f"{root.rstrip('/')}/{d.source_table}"
        names = d.strata if d.strata else folder_names(spark, base) if d.min_score is not None else [""]
        if not names:
            absent.append((d.source_table, base))
        for name in names:
            path = f"{base}/{name}".rstrip("/")
            raw = S.open_table(spark, path)
            if raw is None:
                absent.append((d.source_table, path))
            elif d.strata:
                scans.append(S.scan_stratified_source(raw.withColumn("language", F.lit(name)), d.domain, d.strata, d.min_chars))
            elif d.min_score is not None:
                scans.append(S.scan_scored_source(raw, d.domain, d.min_score))
            else:
                scans.append(S.scan_plain_source(raw, d.domain))
    return S.union_sources(spark, scans), spark.createDataFrame(absent, "source_table string, folder string")
