"""A durable log of learned merges, from which broken-off training goes on.

Each entry is one file with the merges of one round, named for its first rank.  All
its rows state how many they are, so an entry that is not whole is told apart and
ignored, with all that come after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tokenloom.session import local_table

Merge = tuple[int, int, int, int, str, int]  # rank, left, right, new, token, freq
SCHEMA = "rank int, left_id int, right_id int, new_id int, token string, freq long, run int, size int"


class MergeLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.merges: list[Merge] = []
        self.runs: list[int] = []
        entries: dict[int, list] = {}
        try:
            # One row for each merge: as large as the vocabulary.
            rows = spark.read.schema(SCHEMA + ", entry int").parquet(self.folder).collect()
        except AnalysisException:
            rows = []
        for row in rows:
            entries.setdefault(row.entry, []).append(row)
        while found := sorted(entries.get(len(self.merges), [])):
            if [r.rank for r in found] != list(range(found[0].entry, found[0].entry + found[0].size)):
                break
            self.merges += [tuple(r)[:6] for r in found]
            self.runs += [r.run for r in found]
        self.run = max(self.runs, default=0) + 1

    def append(self, merges: Sequence[Merge]) -> None:
        if merges:
            rows = [(*m, self.run, len(merges)) for m in merges]
            local_table(self.spark, rows, SCHEMA).write.mode("overwrite").parquet(f"{self.folder}/entry={merges[0][0]}")
            self.merges += merges
            self.runs += [self.run] * len(merges)
