"""Pre-tokenization of documents into pieces.

Pieces come from ``regexp_extract_all`` with the piece pattern; digit
isolation cuts each piece into single numeric characters and runs of other
characters; byte symbols rewrite each piece in the 256-symbol alphabet.
All three are array expressions evaluated in the JVM.  Byte offsets are a
running sum per document, taken while its pieces are still one array: rows of
pieces, which take many times the space of the text, are neither shuffled nor
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.functions import byte_alphabet as B
from tokenloom.functions import patterns as P


def piece_array(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(P.PIECE), F.lit(0))


def isolate_array(pieces: Column) -> Column:
    def cut(piece: Column) -> Column:
        return F.when(piece.rlike(r"\p{N}"), F.regexp_extract_all(piece, F.lit(P.DIGIT), F.lit(0))).otherwise(F.array(piece))

    return F.flatten(F.transform(pieces, cut))


def pretoken_array(text: Column) -> Column:
    """Pieces after digit isolation, in order."""
    return isolate_array(piece_array(text))


def symbol_array(text: Column) -> Column:
    """Byte-symbol pre-tokens of ``text``, in order."""
    return F.transform(pretoken_array(text), B.to_symbols)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` hashed on its unique ``keys`` into ``spark.sql.shuffle.partitions``
    tasks, whatever the size of its text: work on text costs far more than moving it."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def running_ends(sizes: str) -> Column:
    """Running sum of each array in the column ``sizes``, as an array<long>.

    Each pass adds to every sum the one that many places before it, for 1, 2, 4, ...
    places.  A document takes as many passes as its number of pieces has binary
    digits, and no more memory than its own arrays."""
    places = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda p: p < F.size(sizes))
    return F.aggregate(places, F.col(sizes).cast("array<long>"), lambda sums, p: F.transform(
        sums, lambda s, i: s + F.coalesce(F.get(sums, i - p), F.lit(0))))


def explode_with_offsets(df: DataFrame, id_cols: Sequence[str], pieces: Column,
                         piece_col: str = "piece") -> DataFrame:
    """One row per array element with ``pos`` and UTF-8 ``byte_start`` /
    ``byte_end`` (end exclusive) inside the concatenated text."""
    id_cols = list(id_cols)
    cut = spread(df, id_cols).select(*id_cols, pieces.alias("_pieces"))
    cut = cut.withColumn("_sizes", F.transform("_pieces", lambda p: F.octet_length(p)))
    rows = cut.withColumn("_ends", running_ends("_sizes")).select(
        *id_cols, F.posexplode(F.arrays_zip("_pieces", "_ends")).alias("pos", "_at"))
    end = F.col("_at._ends")
    return rows.select(*id_cols, F.col("pos").cast("int").alias("pos"), F.col("_at._pieces").alias(piece_col),
                       (end - F.octet_length("_at._pieces")).alias("byte_start"), end.alias("byte_end"))


def split_pieces(df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    return explode_with_offsets(df, id_cols, piece_array(F.col(text_col)))


def isolate_digits(df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    return explode_with_offsets(df, id_cols, pretoken_array(F.col(text_col)))


def pretokenize(df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """Pieces, digit isolation and byte symbols with positions and offsets."""
    out = explode_with_offsets(df, id_cols, pretoken_array(F.col(text_col)))
    return out.withColumn("symbols", B.to_symbols(F.col("piece"))).select(
        *id_cols, "pos", "symbols", "byte_start", "byte_end")


def piece_check(df: DataFrame, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """Per document: piece count, and whether the pieces concatenate to the
    text and their byte lengths add up to the text's UTF-8 length (running
    sums of those lengths are the byte spans, so they are then contiguous
    from 0 to the end)."""
    arr = pretoken_array(F.col(text_col))
    return df.select(
        *id_cols,
        F.size(arr).cast("int").alias("n_pieces"),
        ((F.array_join(arr, "") == F.col(text_col))
         & (F.aggregate(F.transform(arr, lambda p: F.octet_length(p).cast("long")), F.lit(0).cast("long"),
                        lambda a, b: a + b) == F.octet_length(F.col(text_col)).cast("long"))).alias("ok"))


def count_pretokens(df: DataFrame, text_col: str = "text", spread_by: Sequence[str] = ()) -> DataFrame:
    """Corpus frequency of each byte-symbol pre-token.  Whole pieces are
    counted first (partial aggregation per task); only the distinct ones are
    cut at digits, and only what is then distinct is mapped to symbols; the map
    is one-to-one so no regrouping is needed.

    ``spread_by`` names unique key columns by which documents are dealt into
    tasks before they are cut (see ``spread``)."""
    if spread_by:
        df = spread(df.select(*spread_by, text_col), spread_by)
    pieces = df.select(F.explode(piece_array(F.col(text_col))).alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))
    parts = pieces.select(F.explode(isolate_array(F.array("piece"))).alias("piece"), "n")
    counted = parts.groupBy("piece").agg(F.sum("n").alias("freq"))
    return counted.select(B.to_symbols(F.col("piece")).alias("word"), F.col("freq").cast("long").alias("freq")) \
        .withColumn("n_symbols", F.length("word").cast("int"))
