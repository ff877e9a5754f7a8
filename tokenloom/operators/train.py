"""Byte-level BPE vocabulary training on a distributed word table.

The word table holds each distinct pre-token once with its corpus
frequency.  Symbols are stored twice: as a string of token ids, each wrapped
in its own spaces (``" 12  34  56 "``), so merging the pair ``(12, 34)``
into ``99`` is ``replace(w, " 12  34 ", " 99 ")``, a left-to-right,
non-overlapping rewrite done by a code-generated built-in; and as an id
array that pair counting slices without parsing.  A round re-parses the
array only for words its merges changed.

Each round counts adjacent pairs weighted by frequency (partial and final
aggregation), fetches only the top candidates to the driver, and accepts a
batch of merges that provably gives the same result as one merge per round:

* the walk stops *before* a pair that shares a symbol the wrong way with an
  accepted pair (its left is an accepted right, or its right an accepted
  left), since merging one would change the other's count;
* it stops *after* a self pair ``(a, a)`` or a pair whose concatenation is
  already a token, since both break the tie argument below;
* it stops at the frequency floor and at the vocabulary size.

A pair created by a batch merge is never more frequent than the overlapping
old pair it came from, which ranks after the batch, and it carries a fresh,
larger id, so it loses ties: nothing the batch creates could have been
chosen before the batch's own later members.

Once the best pairs stand in few words, a round instead takes just the words that
hold them, a slice of bounded size, and merges there until a pair outside could come
first (see ``word_slice``).  The rest of the table isn't touched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions import byte_alphabet as B
from tokenloom.functions import patterns as P
from tokenloom.operators import bpe_merge
from tokenloom.operators.merge_log import Merge, MergeLog
from tokenloom.operators.word_slice import WordSlice
from tokenloom.session import hadoop_delete, local_table, work_dir

N_SPECIAL = len(P.SPECIAL_TOKENS)


def base_vocabulary() -> list[str]:
    """Ids 0-6 the reserved tokens, 7-262 the byte symbols by code point."""
    return list(P.SPECIAL_TOKENS) + list(B.symbols_in_order())


def symbol_id_map() -> Column:
    """Map from byte symbol to its token id (a 256-entry constant)."""
    args = []
    for i, s in enumerate(B.symbols_in_order()):
        args += [F.lit(s), F.lit(N_SPECIAL + i)]
    return F.create_map(*args)


def symbol_chars(word: Column) -> Column:
    """The single-character symbols of a byte-symbol word."""
    return F.regexp_extract_all(word, F.lit("(?s)."), F.lit(0))


def word_table(pretoken_counts: DataFrame) -> DataFrame:
    """``word, freq, w, s``: ``w`` the spaced id string of the word's
    symbols (rewritten by merges), ``s`` the same ids as an array (counted)."""
    ids = F.transform(symbol_chars(F.col("word")),
                      lambda c: F.concat(F.lit(" "), F.try_element_at(symbol_id_map(), c).cast("string"), F.lit(" ")))
    return (pretoken_counts.select("word", F.col("freq").cast("long").alias("freq"),
                                   F.array_join(ids, "").alias("w"))
            .withColumn("s", word_ids(F.col("w"))))


def word_ids(w: Column | str) -> Column:
    """Token ids of a spaced id string (a column, or a column name)."""
    if isinstance(w, str):
        return F.expr(f"transform(split(trim(`{w}`), '  '), x -> cast(x AS INT))")
    return F.transform(F.split(F.trim(w), "  "), lambda x: x.cast("int"))


def count_pairs(words: DataFrame, s_col: str = "s", *also: Column) -> DataFrame:
    """Frequency-weighted adjacent pair counts inside words (overlapping
    occurrences count separately; pairs never span words), and further
    aggregates over the occurrences."""
    ids = F.col(s_col)
    n = F.size(ids)
    pairs = F.arrays_zip(F.slice(ids, 1, n - 1).alias("left_id"), F.slice(ids, 2, n - 1).alias("right_id"))
    return (words.filter(n > 1)
            .select("freq", F.inline(pairs))
            .groupBy("left_id", "right_id").agg(F.sum("freq").cast("long").alias("freq"), *also))


def top_pairs(pairs: DataFrame, min_frequency: int = 2, k: int = 512) -> DataFrame:
    """The best ``k`` pairs at or above the floor, in tie-break order
    (count descending, then smallest left id, then smallest right id).  Only
    ``k`` rows per task reach the final merge."""
    return (pairs.filter(F.col("freq") >= min_frequency)
            .orderBy(F.desc("freq"), "left_id", "right_id").limit(k))


def choose_batch(candidates: Sequence[tuple[int, int, int]], tokens: Sequence[str],
                 token_ids: dict[str, int], max_size: int | None = None,
                 vocab_size: int | None = None, min_frequency: int = 2):
    """Walk ranked ``(left, right, freq)`` candidates and return the merges
    ``(left, right, new_id, token, freq)`` that may be applied together.
    ``tokens`` / ``token_ids`` describe the current vocabulary and are not
    modified."""
    batch = []
    lefts, rights = set(), set()
    size = len(tokens)
    added: dict[str, int] = {}
    for left, right, freq in candidates:
        if freq < min_frequency:
            break
        if vocab_size is not None and size >= vocab_size:
            break
        if max_size is not None and len(batch) >= max_size:
            break
        if left in rights or right in lefts:
            break
        token = tokens[left] + tokens[right]
        existing = token_ids.get(token, added.get(token))
        new_id = existing if existing is not None else size
        batch.append((left, right, new_id, token, freq))
        lefts.add(left)
        rights.add(right)
        if existing is None:
            added[token] = new_id
            size += 1
        if left == right or existing is not None:
            break
    return batch


def apply_batch(words: DataFrame, batch, w_col: str = "w", s_col: str = "s") -> DataFrame:
    """Apply the merges of a batch in order, each left to right without
    overlap.  Only words the batch changed have their id array re-parsed."""
    w = F.col(w_col)
    for left, right, new_id, *_ in batch:
        w = F.replace(w, F.lit(f" {left}  {right} "), F.lit(f" {new_id} "))
    keep = [c for c in words.columns if c not in (w_col, s_col)]
    rewritten = words.select(*keep, F.col(w_col).alias("_old"), F.col(s_col), w.alias(w_col))
    return rewritten.select(*keep, w_col, F.when(F.col(w_col) == F.col("_old"), F.col(s_col))
                            .otherwise(word_ids(w_col)).alias(s_col))


@dataclass
class TrainResult:
    vocab: list[str]
    merges: list[Merge]
    rounds: int
    complete: bool = True                           # False: stopped by ``most_merges``
    runs: list[int] = field(default_factory=list)   # the run that learned each merge


class _RoundTables:
    """Word tables written between rounds to cut the lineage.

    Each is a Parquet table in a folder this run creates under the shared
    checkpoint directory; a table is deleted once its successor has been
    written, so a long run holds one or two copies of the word table rather
    than one per checkpoint.  Tables are read in a session of their own, whose
    settings suit the rounds and leave the caller's alone."""

    def __init__(self, spark: SparkSession):
        self.spark = spark.newSession()
        # Each round is one small aggregate whose shuffle is sized from the table;
        # adaptive re-planning would only add latency.
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")
        self.root = work_dir(spark, "bpe-rounds")
        self.live: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        for old in self.live:
            hadoop_delete(self.spark, old)
        self.live = [path]
        return out

    def close(self) -> None:
        hadoop_delete(self.spark, self.root)


def replay(words: DataFrame, merges: Sequence[Merge]) -> DataFrame:
    """Apply learned merges, in order, to the columns ``w`` and ``s``."""
    rules = words.sparkSession.sparkContext.broadcast([m[1:4] for m in merges])  # as large as the vocabulary
    done = words.select("freq", "s").mapInArrow(bpe_merge.replayer(rules), "freq long, s array<int>")
    spaced = F.array_join(F.transform("s", lambda i: F.concat(F.lit(" "), i.cast("string"), F.lit(" "))), "")
    return done.select("freq", spaced.alias("w"), "s")


def train_bpe(spark: SparkSession, pretoken_counts: DataFrame, vocab_size: int = 32768,
              min_frequency: int = 2, candidates: int = 2048, checkpoint_every: int = 16,
              max_batch: int | None = 256, rows_per_partition: int = 200_000, slice_words: int = 20_000,
              log: str | None = None, most_merges: int | None = None) -> TrainResult:
    """Learn merges until the vocabulary has ``vocab_size`` tokens or the
    best pair count falls below ``min_frequency``.

    The word table stays distributed; per round only the top ``candidates``
    pairs and at most ``slice_words`` words reach the driver.  Words down to one
    symbol are dropped, the table is kept in memory between rounds and written to
    the shared checkpoint folder every ``checkpoint_every`` rounds to cut the
    lineage (only the latest written table is kept).

    ``log`` names a folder that keeps the merges of each round as they are learned.
    Training with the same words and settings then goes on after the last of them.
    ``most_merges`` ends this run after so many new merges, for a later one to go on.
    """
    progress = MergeLog(spark, log) if log else None
    tables = _RoundTables(spark)
    try:
        words = word_table(pretoken_counts).select("freq", "w", "s").filter(F.size("s") > 1)
        words = tables.write(words, "words")
        if progress and progress.merges:
            words = tables.write(replay(words, progress.merges).filter(F.size("s") > 1), "taken-over")
        # Partitions in proportion to the word table: every round is a small
        # aggregate, so per-task overhead, not data, dominates small tables.
        parts = max(1, -(-words.count() // rows_per_partition))
        tables.spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        words = tables.write(words.repartition(parts), "round-0")
        return _train_loop(tables, words, vocab_size, min_frequency, candidates, checkpoint_every, max_batch,
                           slice_words, progress, most_merges)
    finally:
        tables.close()


def _choose_slice(ranked: Sequence, truncated: bool, min_frequency: int, slice_words: int) -> tuple[list, int]:
    """The best pairs whose words are at most ``slice_words``, and the highest count
    that any other pair may have."""
    total, n = 0, 0
    while n < len(ranked) and total + ranked[n]["words"] <= slice_words:
        total += ranked[n]["words"]
        n += 1
    if n < len(ranked):
        others = ranked[n]["freq"]
    else:
        others = ranked[-1]["freq"] if truncated else min_frequency - 1
    return [r for r in ranked[:n] if r["freq"] > others], others


def _holds(pairs: Sequence) -> Column:
    """Whether a word has any of the pairs."""
    codes = ",".join(f"{(r['left_id'] << 32) + r['right_id']}L" for r in pairs)
    return F.expr("exists(zip_with(slice(s, 1, size(s) - 1), slice(s, 2, size(s) - 1), "
                  f"(a, b) -> shiftleft(cast(a as long), 32) + b), p -> p in ({codes}))")


def _train_loop(tables, words, vocab_size, min_frequency, candidates, checkpoint_every, max_batch, slice_words,
                progress, most_merges):
    tokens = base_vocabulary()
    token_ids = {t: i for i, t in enumerate(tokens)}
    merges: list[Merge] = []
    rounds = 0

    def learn(batch) -> None:
        for left, right, new_id, token, freq in batch:
            merges.append((len(merges), left, right, new_id, token, freq))
            if new_id == len(tokens):
                tokens.append(token)
                token_ids[token] = new_id

    if progress:
        learn([m[1:] for m in progress.merges])
    last = None if most_merges is None else len(merges) + most_merges
    # Cached tables of earlier rounds.  One is released only after the table
    # derived from it has been computed, so no round recomputes (and no plan
    # stacks) more than one batch of merges.
    held: list[DataFrame] = []
    while len(tokens) < vocab_size and len(merges) != last:
        known = len(merges)
        pairs = count_pairs(words, "s", F.count(F.lit(1)).alias("words"))
        top = top_pairs(pairs, min_frequency, candidates).collect()
        for old in held[:-1]:
            old.unpersist()
        del held[:-1]
        rounds += 1
        room = max_batch if last is None else min(max_batch or last, last - known)
        batch = choose_batch([(r["left_id"], r["right_id"], r["freq"]) for r in top], tokens, token_ids,
                             max_size=room, vocab_size=vocab_size, min_frequency=min_frequency)
        if not batch:
            break
        chosen, others = _choose_slice(top, len(top) == candidates, min_frequency, slice_words)
        if len(chosen) > len(batch):
            mine = _holds(chosen)
            part = WordSlice([(r["s"], r["freq"]) for r in words.filter(mine).select("s", "freq").collect()], others)
            while len(tokens) < vocab_size and len(merges) != last and (best := part.best()) and best[2] >= min_frequency:
                left, right, freq = best
                token = tokens[left] + tokens[right]
                new_id = token_ids.get(token, len(tokens))
                part.merge(left, right, new_id, new_id < len(tokens))
                learn([(left, right, new_id, token, freq)])
            rows = [(f, "".join(f" {i} " for i in ids), ids) for ids, f in zip(part.words, part.freq) if len(ids) > 1]
            nxt = words.filter(~mine).union(local_table(tables.spark, rows, words.schema))
        else:
            learn(batch)
            nxt = apply_batch(words, batch).filter(F.size("s") > 1)
        if progress:
            progress.append(merges[known:])
        if rounds % checkpoint_every == 0:
            words = tables.write(nxt, f"round-{rounds}")
            for old in held:
                old.unpersist()
            held = []
        else:
            words = nxt.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(words)
    for old in held:
        old.unpersist()
    return TrainResult(tokens, merges, rounds, last is None or len(merges) < last, progress.runs if progress else [1] * len(merges))
