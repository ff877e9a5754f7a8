"""The 256-symbol byte alphabet of byte-level BPE.

Bytes 33-126, 161-172 and 174-255 stand for themselves; the other 68 bytes
map, in increasing byte order, to U+0100, U+0101, ... (so space is 'Ġ',
newline 'Ċ' and NUL 'Ā').  Every piece of text becomes one symbol per UTF-8
byte, and the map is one-to-one.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _kept(b: int) -> bool:
    return 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255


@lru_cache(maxsize=1)
def byte_to_symbol() -> tuple[str, ...]:
    """Symbol for each byte value 0-255."""
    out, shift = [], 0
    for b in range(256):
        if _kept(b):
            out.append(chr(b))
        else:
            out.append(chr(0x100 + shift))
            shift += 1
    return tuple(out)


@lru_cache(maxsize=1)
def symbol_to_byte() -> dict[str, int]:
    return {s: b for b, s in enumerate(byte_to_symbol())}


@lru_cache(maxsize=1)
def symbols_in_order() -> tuple[str, ...]:
    """The 256 symbols sorted by code point: the order of byte token ids."""
    return tuple(sorted(byte_to_symbol()))


def _remapped() -> tuple[str, str]:
    table = byte_to_symbol()
    raw = [b for b in range(256) if not _kept(b)]
    return "".join(chr(b) for b in raw), "".join(table[b] for b in raw)


def latin1_of_utf8(col: Column) -> Column:
    """The UTF-8 bytes of ``col`` as a string of U+0000-U+00FF characters."""
    return F.decode(F.encode(col, "UTF-8"), "ISO-8859-1")


def to_symbols(col: Column) -> Column:
    """Rewrite text in the byte alphabet, one symbol per UTF-8 byte."""
    raw, mapped = _remapped()
    return F.translate(latin1_of_utf8(col), raw, mapped)


def symbols_to_latin1(col: Column) -> Column:
    """Inverse of ``to_symbols`` up to the byte string, still as Latin-1
    characters.  ``translate`` deletes characters mapped to NUL, so 'Ā' is
    turned back into NUL with ``replace`` instead."""
    raw, mapped = _remapped()
    nul_symbol = mapped[0]
    return F.replace(F.translate(col, mapped[1:], raw[1:]), F.lit(nul_symbol), F.lit("\x00"))


def latin1_to_text(col: Column) -> Column:
    """Decode a Latin-1-encoded byte string as UTF-8, each maximal ill-formed
    subsequence becoming U+FFFD."""
    return F.make_valid_utf8(F.encode(col, "ISO-8859-1").cast("string"))
