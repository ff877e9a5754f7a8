"""Text cleaning expressions.

Cleaning follows one fixed order: repair malformed UTF-8, drop blank
documents, remove U+0000, drop documents left blank, then fold non-ASCII
numerals to ASCII digits.  Surviving text is never trimmed.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
STRIP_WS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NUL = "\x00"


@lru_cache(maxsize=1)
def numeral_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: every non-ASCII character whose
    Unicode numeric value is a whole number 0-9, and that digit.

    Built from the running Python's Unicode database by rule (numeric value,
    not NFKC), so ``½`` and ``十`` stay while ``²``, ``①`` and ``三`` fold.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if not ch.isnumeric():
            continue
        value = unicodedata.numeric(ch, None)
        if value is None or value != int(value) or not 0 <= value <= 9:
            continue
        src.append(ch)
        dst.append(str(int(value)))
    return "".join(src), "".join(dst)


def stripped(col: Column) -> Column:
    """``col`` with Python ``str.strip()`` white space removed at both ends."""
    return F.btrim(col, F.lit(STRIP_WS))


def is_blank(col: Column) -> Column:
    """True when nothing but white space is left (null stays null)."""
    return F.ltrim(col, F.lit(STRIP_WS)) == ""


def repair_utf8(col: Column) -> Column:
    """Replace each maximal ill-formed UTF-8 subsequence with U+FFFD."""
    return F.make_valid_utf8(col)


def strip_nul(col: Column) -> Column:
    return F.replace(col, F.lit(NUL), F.lit(""))


def fold_numerals(col: Column) -> Column:
    """Fold numerals.  Every foldable character is non-ASCII, so pure ASCII
    text (byte length equal to character length) skips the ``translate``."""
    src, dst = numeral_fold_table()
    return F.when(F.octet_length(col) == F.length(col), col).otherwise(F.translate(col, src, dst))


def count_foldable(col: Column) -> Column:
    """Number of characters ``fold_numerals`` rewrites."""
    src, _ = numeral_fold_table()
    return F.length(col) - F.length(F.translate(col, src, ""))


def clean_text(col: Column) -> Column:
    """Cleaned text, without the keep decision (see ``keep_clean``)."""
    return fold_numerals(strip_nul(repair_utf8(col)))


def keep_clean(col: Column) -> Column:
    """True for text that survives cleaning: not null, and not blank once
    repaired and stripped of NUL (a text blank before NUL removal is blank
    after it too, so one test covers both checks)."""
    return col.isNotNull() & ~is_blank(strip_nul(repair_utf8(col)))


def utf8_bytes(col: Column) -> Column:
    """UTF-8 size in bytes as a 64-bit integer."""
    return F.octet_length(col).cast("long")
