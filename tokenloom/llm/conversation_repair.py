"""Repair of conversations that lost their structure.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant that alternate and end with the assistant.  A faulty one is
brought to this form by the cheapest edits: keep a turn, give it the other role,
delete it, or insert an empty one.

The edits are paths through a lattice of turns and roles.  Two searches, from its
start and from its end, meet in the middle; all cheapest paths through the
crossings are compared, and the one whose audit comes first is taken.  Long
conversations are searched in pieces, whose paths are then joined, so no task
holds a whole one.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.tables import stored

#: What an edit costs.  An undeleted truncated turn adds TRUNCATED.
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one search covers, and pieces that one task joins.
PIECE, JOINED = 1024, 256
#: What came last: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
IN_ORDER = {"su", "ua", "au"}

PATHS = "array<struct<entry:int, exit:int, cost:long, audit:string>>"
JOINT = f"paths {PATHS}, head string, tail string, illegal long"


@lru_cache(None)
def _steps(turn: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edit) of what can be done with a turn.
    It is given by its role's initial and its fault: d (to delete), t or -."""
    role, fault = turn
    steps = [(s, s, DELETE, "D") for s in STATES]
    if fault != "d":
        more = TRUNCATED if fault == "t" else 0
        steps += [(s, NEXT[s], RELABEL + more, "R") for s in STATES]
        steps += [(s, after, more, "K") for s, after in KEPT.get(role, {}).items()]
    return steps


class _Side:
    """One of the two searches.  Equal costs are settled in the order of the turns,
    so a node's least audit is known when the node is settled."""

    def __init__(self, turns: list[str], sources: list[tuple[int, int]], forward: bool):
        self.turns, self.forward = turns, forward
        self.found = {node: (0, "") for node in sources}
        self.heap = [(0, self._depth(i), i, state) for i, state in sources]
        self.settled: set[tuple[int, int]] = set()
        heapq.heapify(self.heap)

    def _depth(self, i: int) -> int:
        return i if self.forward else len(self.turns) - i

    def least(self) -> float:
        while self.heap and self.heap[0][2:] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> list[tuple[int, int]]:
        """Settle the nearest node and return the nodes that it improves."""
        cost, _, i, state = heapq.heappop(self.heap)
        self.settled.add((i, state))
        audit = self.found[i, state][1]
        reached = []
        if self.forward:
            edges = [(i, NEXT[state], INSERT, "I")]
            if i < len(self.turns):
                edges += [(i + 1, b, c, e) for a, b, c, e in _steps(self.turns[i]) if a == state]
        else:
            edges = [(i, a, INSERT, "I") for a in STATES if NEXT[a] == state]
            if i > 0:
                edges += [(i - 1, a, c, e) for a, b, c, e in _steps(self.turns[i - 1]) if b == state]
        for j, other, more, edit in edges:
            new = cost + more, audit + edit if self.forward else edit + audit
            old = self.found.get((j, other))
            if old is None or new < old:
                self.found[j, other] = new
                reached.append((j, other))
                if old is None or new[0] < old[0]:
                    heapq.heappush(self.heap, (new[0], self._depth(j), j, other))
        return reached


def cheapest(turns: list[str], entry: int, exits: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that lead from a state to one of
    ``exits``; of equally cheap ones, those whose audit comes first."""
    ahead = _Side(turns, [(0, entry)], True)
    back = _Side(turns, [(len(turns), state) for state in exits], False)
    best = min((ahead.found[n][0] + back.found[n][0] for n in ahead.found.keys() & back.found.keys()), default=float("inf"))
    while (a := ahead.least()) + (b := back.least()) <= best and a + b < float("inf"):
        side, other = (ahead, back) if a <= b else (back, ahead)
        for node in side.settle():
            if node in other.found:
                best = min(best, side.found[node][0] + other.found[node][0])
    audits = [ahead.found[n][1] + back.found[n][1] for n in ahead.found.keys() & back.found.keys()
              if ahead.found[n][0] + back.found[n][0] == best]
    return (best, min(audits)) if audits else None


@lru_cache(1 << 16)
def _paths(codes: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a piece for each way to enter and to leave it."""
    turns = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    found = []
    for entry in (START,) if first else STATES:
        for exits in ((START, ASSISTANT),) if last else ((s,) for s in STATES):
            if path := cheapest(turns, entry, exits):
                found.append({"entry": entry, "exit": exits[-1], "cost": path[0], "audit": path[1]})
    return found


def _disorder(roles: str) -> int:
    return sum(roles[i:i + 2] not in IN_ORDER for i in range(len(roles) - 1))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        codes = [r["codes"] for r in rows]
        made = {"paths": [_paths(r["codes"], r["first"], r["last"]) for r in rows],
                "head": [c[0] for c in codes], "tail": [c[-2] for c in codes],
                "illegal": [_disorder(c[::2]) for c in codes]}
        yield _with(batch.select(["conv_id", "piece"]), made)


def _with(batch: pa.RecordBatch, made: dict[str, list]) -> pa.RecordBatch:
    kinds = {"paths": pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])),
             "head": pa.string(), "tail": pa.string(), "illegal": pa.int64()}
    return pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v, kinds[k]) for k, v in made.items())],
                                      [*batch.schema.names, *made])


def _chain(one: list[dict], two: list[dict]) -> list[dict]:
    """The cheapest edits through two neighbouring pieces."""
    least: dict[tuple[int, int], tuple[int, str]] = {}
    for a in one:
        for b in two:
            if a["exit"] == b["entry"]:
                new, ends = (a["cost"] + b["cost"], a["audit"] + b["audit"]), (a["entry"], b["exit"])
                least[ends] = min(new, least.get(ends, new))
    return [{"entry": e, "exit": x, "cost": c, "audit": t} for (e, x), (c, t) in least.items()]


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made: dict[str, list] = {"paths": [], "head": [], "tail": [], "illegal": []}
        for parts in batch.column("parts").to_pylist():
            paths = parts[0]["paths"]
            for part in parts[1:]:
                paths = _chain(paths, part["paths"])
            made["paths"].append(paths)
            made["head"].append(parts[0]["head"])
            made["tail"].append(parts[-1]["tail"])
            made["illegal"].append(sum(p["illegal"] for p in parts)
                                   + sum(_disorder(a["tail"] + b["head"]) for a, b in zip(parts, parts[1:])))
        yield _with(batch.select(["conv_id", "piece"]), made)


def _joined(pieces: DataFrame, into: Column) -> DataFrame:
    grouped = pieces.groupBy("conv_id", into.alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("piece", "paths", "head", "tail", "illegal"))).alias("parts"))
    return grouped.mapInArrow(_join, f"conv_id {dict(pieces.dtypes)['conv_id']}, piece long, {JOINT}")


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` in order, each with its position ``pos`` in the whole table."""
    order = ["conv_id", "turn", "role"]
    split = turns.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    kept = stored(split.withColumn("_id", F.monotonically_increasing_id()), "turns")
    part, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    # One row for each partition.
    before, starts = 0, {}
    for r in sorted(kept.groupBy(part.alias("part")).count().collect()):
        starts[r.part], before = before, before + r["count"]
    offsets = kept.sparkSession.createDataFrame([*starts.items()], "part long, start long")
    return kept.join(F.broadcast(offsets), part == F.col("part")).withColumn("pos", F.col("start") + row).drop("_id", "part", "start")


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, pos, fault`` for each turn in order, where
    fault is its first fault: blank (only ASCII white space), duplicate (role and
    text of an earlier turn), truncated (its last visible character is none of
    ``.!?``) or null.

    Turns of a conversation come by turn (null first), then by role and text.
    Null roles and texts count as empty.  Rows without conv_id are left out.
    """
    empty = F.lit("")
    placed = _placed(turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("new"))
    visible = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", " " * 5))
    return placed.join(firsts, "pos", "left").select(
        "conv_id", "turn", "role", "text", "pos",
        F.when(visible == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"))


@dataclass
class Repair:
    """``summary``: conv_id, blank, duplicate, truncated, illegal (neighbours whose
    roles don't follow each other), cost and audit, the edits' initials in order.
    ``turns``: conv_id, n (from 0), role, text and edit of each repaired turn."""
    summary: DataFrame
    turns: DataFrame


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn that the edits leave: its number, its source's position
    and, where it is new, its role.  Roles alternate, and as the last turn is the
    assistant's, an odd number of turns starts with a system turn."""
    for batch in batches:
        for conv, start, audit in zip(*(batch.column(c) for c in ("conv_id", "start", "audit"))):
            edits = np.frombuffer(audit.as_buffer() or b"", np.uint8)
            odd, n, pos = int(np.count_nonzero(edits != ord("D"))) % 2, 0, start.as_py()
            for at in range(0, len(edits), 1 << 16):
                part = edits[at:at + (1 << 16)]
                source = pos + np.cumsum(part != ord("I")) - (part != ord("I"))
                pos += int(np.count_nonzero(part != ord("I")))
                left = part != ord("D")
                part, source = part[left], source[left]
                number = n + np.arange(len(part))
                n += len(part)
                role = np.where((number + odd) % 2 == 0, "user", "assistant")
                yield pa.RecordBatch.from_arrays([
                    pa.array([conv.as_py()] * len(part), batch.column("conv_id").type), pa.array(number, pa.int64()),
                    pa.array(source, pa.int64()), pa.array(np.where(part == ord("K"), None, role), pa.string()),
                    pa.array([chr(c) for c in part], pa.string())], ["conv_id", "n", "pos", "new_role", "edit"])


def repair(turns: DataFrame, piece: int = PIECE) -> Repair:
    """Bring every conversation of ``turns`` (conv_id, turn, role, text) to a sound
    form by the cheapest edits.

    Keeping a turn costs nothing, another role 3, deleting 4, inserting an empty
    turn 3; a truncated turn that stays adds 3.  Blank and repeated turns are
    deleted.  Of equally cheap edits, those whose initials (D, I, K, R) come first
    are taken.  Order, nulls and repeated rows: see ``find_faults``.  Other columns
    are ignored; an empty table has no conversations.  ``piece`` is the number of
    turns that one search covers.
    """
    known = stored(find_faults(turns), "faults")
    key = dict(known.dtypes)["conv_id"]
    role = F.substring("role", 1, 1)
    code = F.concat(F.when(role.isin("s", "u", "a"), role).otherwise("o"),
                    F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("-"))
    cut = (known.groupBy("conv_id", F.floor(F.col("pos") / piece).alias("piece"))
           .agg(F.array_sort(F.collect_list(F.struct("pos", code.alias("code")))).alias("codes"))
           .select("conv_id", "piece", F.array_join(F.transform("codes", lambda c: c["code"]), "").alias("codes")))
    counts = known.groupBy("conv_id").agg(
        F.min("pos").alias("start"), F.max("pos").alias("end"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    whole = cut.join(counts.select("conv_id", "start", "end"), "conv_id").select(
        "conv_id", "piece", "codes", (F.floor(F.col("start") / piece) == F.col("piece")).alias("first"),
        (F.floor(F.col("end") / piece) == F.col("piece")).alias("last"))
    pieces = stored(whole.mapInArrow(_search, f"conv_id {key}, piece long, {JOINT}"), "edits")
    while not pieces.groupBy("conv_id").count().where(F.col("count") > JOINED).isEmpty():
        pieces = stored(_joined(pieces, F.floor(F.col("piece") / JOINED)), "edits")
    path = F.col("paths")[0]
    found = stored(_joined(pieces, F.lit(0).cast("long")).select("conv_id", "illegal", path["cost"].alias("cost"), path["audit"].alias("audit"))
                   .join(counts, "conv_id"), "edits")
    edited = found.select("conv_id", "start", "audit").mapInArrow(
        _edited, f"conv_id {key}, n long, pos long, new_role string, edit string")
    texts = edited.where("edit != 'I'").join(known.select("pos", "role", "text"), "pos").select(
        "conv_id", "n", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    new = edited.where("edit = 'I'").select("conv_id", "n", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    return Repair(found.select("conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), texts.union(new))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None

    def row(kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])
    for batch in batches:
        kind = batch.column("conv_id").type
        for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
            if digest is not None and conv == last:
                digest.update(b"\n")
            else:
                if digest is not None:
                    yield row(kind)
                last, digest = conv, hashlib.sha256()
            digest.update(line.as_buffer())
    if digest is not None:
        yield row(kind)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, by ``n``,
    joined by line feeds.  Texts pass through a task one after another."""
    lines = turns.select("conv_id", "n", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "n").mapInArrow(
        _digests, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
