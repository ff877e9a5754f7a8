"""Tables that a job writes for itself in the session's shared folder, and
groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tokenloom.session import hadoop_delete, work_dir


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, name: str) -> str:
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back, so that later
    steps start from files that outlive any executor.  What was shuffled on the
    way is deleted as soon as the table is written."""
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


def fetched(df: DataFrame, name: str) -> list[Row]:
    """The rows of a small table.  They are written first, as by ``stored``, and
    the new folder is deleted once they are here, so repeated steps leave no
    files behind."""
    path = _write(df, name)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).collect()
    hadoop_delete(df.sparkSession, path)
    return rows


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, from batches that come sorted by a
    key that is never null.  Holds one run at a time."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        table = pa.Table.from_batches([batch])
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.concat_tables(held)
                held = []
            last = keys[a]
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)
