"""Scans of the three text corpora into the common document layout.

Every scan returns ``domain, stratum, stratum_rank, seq, text, score,
n_bytes`` where ``seq`` is the order key inside a stratum and ``text`` is
cleaned (see ``tokenloom.functions.text``).  A missing text column counts as empty.  Cheap predicates (score,
language) are written as plain comparisons so Parquet can skip data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions import text as T

DOC_COLUMNS = ("domain", "stratum", "stratum_rank", "seq", "text", "score", "n_bytes")


def with_defaults(df: DataFrame, **defaults) -> DataFrame:
    """``df`` with each named column that it lacks, filled with a default."""
    return df.withColumns({c: F.lit(v) for c, v in defaults.items() if c not in df.columns})


def _layout(df: DataFrame, domain: str, stratum, stratum_rank, seq: str, text: str,
            score, min_chars: int | None = None) -> DataFrame:
    df = with_defaults(df, **{text: ""})
    raw = F.col(text)
    clean = T.clean_text(raw)
    if min_chars is not None:
        # Measured before numerals are folded: that changes neither length nor white space.
        df = df.filter(F.length(T.stripped(T.strip_nul(T.repair_utf8(raw)))) >= int(min_chars))
    return (
        df.filter(T.keep_clean(raw))
        .select(
            F.lit(domain).alias("domain"),
            stratum.alias("stratum"),
            stratum_rank.cast("int").alias("stratum_rank"),
            F.col(seq).cast("long").alias("seq"),
            clean.alias("text"),
            score.cast("double").alias("score"),
        )
        .withColumn("n_bytes", T.utf8_bytes(F.col("text")))
    )


def scan_plain_source(df: DataFrame, domain: str, text_col: str = "text",
                      order_col: str = "doc_id") -> DataFrame:
    """A corpus with one stratum and no score filter (the math corpus)."""
    return _layout(df, domain, F.lit(domain), F.lit(0), order_col, text_col,
                   F.lit(None))


def scan_scored_source(df: DataFrame, domain: str, min_score: float = 3.0,
                       text_col: str = "text", order_col: str = "doc_id",
                       score_col: str = "score") -> DataFrame:
    """A prose corpus kept at ``score >= min_score`` (NaN passes, null fails); a
    missing score column counts as 0."""
    kept = with_defaults(df, **{score_col: 0.0}).filter(score_passes(F.col(score_col), min_score))
    return _layout(kept, domain, F.lit(domain), F.lit(0), order_col, text_col,
                   F.col(score_col))


def score_passes(score, min_score: float):
    """Keep unless the score is less than ``min_score``.  Spark orders NaN
    above every number, so NaN passes; a null score fails."""
    return score >= F.lit(float(min_score))


def scan_stratified_source(df: DataFrame, domain: str, strata: Sequence[str],
                           min_chars: int | None = 20, text_col: str = "content",
                           order_col: str = "file_id",
                           stratum_col: str = "language") -> DataFrame:
    """A corpus split into ordered strata (code by language).  Only listed
    strata are read; ``stratum_rank`` is the zero-based list position."""
    strata = list(strata)
    kept = df.filter(F.col(stratum_col).isin(strata))
    rank = F.array_position(F.array(*[F.lit(s) for s in strata]), F.col(stratum_col)) - 1
    return _layout(kept, domain, F.col(stratum_col), rank, order_col, text_col, F.lit(None), min_chars)


def open_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Open a Parquet table, or None when it does not exist.  Only failing
    to open is tolerated; errors while reading still fail the job."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def empty_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "domain string, stratum string, stratum_rank int, seq long, text string, "
            "score double, n_bytes long")


def union_sources(spark: SparkSession, sources: Sequence[DataFrame | None]) -> DataFrame:
    """Bag union of scanned sources; a source that could not be opened
    (None) contributes no rows."""
    present = [s.select(*DOC_COLUMNS) for s in sources if s is not None]
    if not present:
        return empty_docs(spark)
    out = present[0]
    for s in present[1:]:
        out = out.unionByName(s)
    return out
