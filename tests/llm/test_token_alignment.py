import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tokenloom.llm import token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    r = random.Random(8)
    words = "the and alignment tokens überall naïve 漢字 🙂 1234 isn't <|endoftext|> </s> x▁y \t \n\n é".split(" ")
    odd = [None, "", " ", "a", "\x00", "▁", "<|endoftext|>", "z" * 5000, " " * 5000, "the the", "the the"]
    return odd + [" ".join(r.choice(words) for _ in range(r.randrange(1, 40))) for _ in range(60)]


def expected(rows, paths):
    """Every link found by comparing the bytes that two tokens cover."""
    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbol = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def piece(i):
        return bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
    links, sizes = {}, {}
    for i, text in rows:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        strings = [[bytes(symbol[c] for c in one.id_to_token(x)) for x in a], [piece(x) for x in b]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in strings):
            links[i], sizes[i] = [], (0, 0, 0, "")
            continue
        spans = []
        for ids, side in zip((a, b), strings):
            at, found = 0, []
            for x, s in zip(ids, side):
                found.append((at, at + len(s), x))
                at += len(s)
            spans.append(found)
        links[i] = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if max(s, t) < min(e, f)]
        ends = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = [[[str(x) for s, e, x in side if lo <= s < hi] for side in spans] for lo, hi in zip([0, *ends], ends)]
        sizes[i] = (len(a), len(b), len(groups), ";".join("|".join(map(",".join, g)) for g in groups))
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return links, sizes, counts, best


def test_links_and_their_counts(spark, paths):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id int, text string, run string").repartition(3)
    links, sizes, counts, best = expected(rows, paths)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups) for r in token_alignment.align(docs, *paths).collect()} == sizes
    got = {r.doc_id: r for r in token_alignment.weigh_links(docs, *paths).collect()}
    assert len(got) == len(rows)
    for i, r in got.items():
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(links[i]), sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i]))
        assert r.groups_sha256 == (hashlib.sha256(sizes[i][3].encode()).hexdigest() if sizes[i][3] else "")
    pairs = {(r.a, r.b): (r.docs, r.best) for r in token_alignment.count_pairs(docs, *paths).collect()}
    assert pairs == {p: (n, n == best[p[0]]) for p, n in counts.items()}


def test_repeated_ids_and_empty_table(spark, paths):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, None)], "doc_id int, text string")
    a, b, c = sorted(token_alignment.weigh_links(docs, *paths).collect(), key=lambda r: -r.n_a)
    assert a == b and a.n_best == a.n_links > 0 and a.count_sum == 2 * a.n_links and c.n_links == c.count_sum == 0
    assert token_alignment.weigh_links(docs.limit(0), *paths).collect() == []
    assert token_alignment.count_pairs(docs.where("text is null"), *paths).collect() == []
