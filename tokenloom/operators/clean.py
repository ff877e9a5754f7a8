"""Cleaning and filtering operators over a text column.

Each operator is one projection and/or one filter over built-in
expressions, so a whole cleaning chain stays inside one code-generated
stage next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.functions import text as T
from tokenloom.sources.corpora import score_passes


def drop_blank(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows whose text is null, empty or only white space."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~T.is_blank(c))


def strip_nul(df: DataFrame, col: str = "text") -> DataFrame:
    """Remove U+0000 characters, then drop rows left blank."""
    return drop_blank(df.withColumn(col, T.strip_nul(F.col(col))), col)


def repair_utf8(df: DataFrame, col: str = "content", out: str | None = None,
                count_col: str | None = None) -> DataFrame:
    """Make the column valid UTF-8; optionally count the U+FFFD added."""
    out = out or col
    fixed = T.repair_utf8(F.col(col))
    if count_col:
        df = df.withColumn(
            count_col,
            F.coalesce((_replacement_chars(fixed) - _replacement_chars(F.col(col))).cast("int"),
                       F.lit(0)),
        )
    return df.withColumn(out, fixed)


def _replacement_chars(c):
    """U+FFFD characters in ``c``, counted on raw bytes (EF BF BD), so input
    that is not valid UTF-8 is never decoded on the way."""
    return (F.octet_length(c) - F.octet_length(F.replace(c, F.lit("\ufffd"), F.lit("")))) / 3


def fold_numerals(df: DataFrame, col: str = "text", count_col: str | None = None) -> DataFrame:
    """Rewrite non-ASCII numerals of whole value 0-9 as ASCII digits."""
    if count_col:
        df = df.withColumn(count_col, T.count_foldable(F.col(col)).cast("int"))
    return df.withColumn(col, T.fold_numerals(F.col(col)))


def sanitize_corpus(df: DataFrame, col: str = "text") -> DataFrame:
    """Repair, drop blanks, strip NUL, drop blanks again, fold numerals; the
    surviving text is not trimmed."""
    c = F.col(col)
    return df.filter(T.keep_clean(c)).withColumn(col, T.clean_text(c))


def filter_min_score(df: DataFrame, min_score: float = 3.0, col: str = "score") -> DataFrame:
    """Keep ``score >= min_score``: NaN passes, null fails."""
    return df.filter(score_passes(F.col(col), min_score))


def filter_min_length(df: DataFrame, min_chars: int = 20, col: str = "text") -> DataFrame:
    """Keep rows whose text, stripped at both ends, has at least
    ``min_chars`` code points."""
    return df.filter(F.length(T.stripped(F.col(col))) >= int(min_chars))


def with_byte_length(df: DataFrame, col: str = "text", out: str = "n_bytes") -> DataFrame:
    return df.withColumn(out, T.utf8_bytes(F.col(col)))
