import hashlib
import random
import re
from functools import lru_cache

from tokenloom.llm.conversation_repair import digests, repair

SOUND = re.compile("(s?(ua)+)?")


def least_edits(turns):
    """Cost and audit by trying all edits, for (role, text, fault) turns."""
    @lru_cache(None)
    def rest(i, last, inserted):
        ends = [(0, "")] if i == len(turns) and last in ("", "a") else []
        new = "a" if last == "u" else "u"
        if inserted < 2:
            ends += [(c + 3, "I" + a) for c, a in rest(i, new, inserted + 1)]
        if i < len(turns):
            role, _, fault = turns[i]
            ends += [(c + 4, "D" + a) for c, a in rest(i + 1, last, 0)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ends += [(c + 3 + more, "R" + a) for c, a in rest(i + 1, new, 0)]
                if role[:1] == new or (role[:1], last) == ("s", ""):
                    ends += [(c + more, "K" + a) for c, a in rest(i + 1, role[:1], 0)]
        return [min(ends)] if ends else []
    return rest(0, "", 0)[0]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = role or "", text or ""
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit = least_edits(tuple(turns))
    lines, i = [], 0
    odd = len(audit.replace("D", "")) % 2
    for edit in audit:
        if edit != "D":
            role = ("user", "assistant")[(len(lines) + odd) % 2]
            lines.append(f"{turns[i][0] if edit == 'K' else role}:{'' if edit == 'I' else turns[i][1]}")
        i += edit != "I"
    roles = [t[0][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    return (*faults, illegal, cost, audit), "\n".join(lines)


def conversations():
    """Made-up chat turns with every kind of fault."""
    r = random.Random(3)
    made = {}
    for c in range(150):
        made[c] = [(r.choice([None, *range(9)]), r.choice(["user", "assistant"] * 4 + ["system", "tool", None]),
                    r.choice(["Yes.", "No!", "Why?\n", "and then", "", " \t", None, f"{r.random()}."])) for _ in range(r.randrange(1, 9))]
    made[200] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(60)]
    made[201] = [(i, r.choice(["user", "assistant"]), f"Turn {i}" + r.choice([".", ""])) for i in range(60)]
    return made


def check(spark, piece):
    made = conversations()
    rows = [(c, *turn, "x") for c, turns in made.items() for turn in turns] + [(None, 1, "user", "Nobody.", "x")]
    fixed = repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string"), piece)
    want = {c: expected(turns) for c, turns in made.items()}
    assert {r[0]: tuple(r[1:]) for r in fixed.summary.collect()} == {c: w[0] for c, w in want.items()}
    assert {r.conv_id: r.sha256 for r in digests(fixed.turns).collect()} == {
        c: hashlib.sha256(w[1].encode()).hexdigest() for c, w in want.items() if w[1]}


def test_cheapest_edits(spark):
    check(spark, 1024)


def test_conversations_longer_than_a_piece(spark):
    check(spark, 4)


def test_repaired_turns_have_a_sound_order(spark):
    rows = [(c, *turn) for c, turns in conversations().items() for turn in turns]
    fixed = repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).turns
    roles = {}
    for r in sorted(fixed.collect()):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(SOUND.fullmatch(r) for r in roles.values())


def test_empty_table(spark):
    fixed = repair(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert fixed.summary.collect() == fixed.turns.collect() == digests(fixed.turns).collect() == []
