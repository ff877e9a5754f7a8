import os
from types import SimpleNamespace

import pyarrow as pa
import regex

from tokenloom.functions import byte_alphabet as B
from tokenloom.functions import patterns as P
from tokenloom.operators import bpe_merge
from tokenloom.sources import model_store as MS

PY_WS = r"\t-\r\x85\p{Z}"
PY_PIECE = (r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?[^" + PY_WS + r"\p{L}]+[\r\n]*|[" + PY_WS + r"]*[\r\n]+|[" + PY_WS + r"]+")


def reference_encode(text, tokens, merges):
    """Straightforward encoder: split reserved markers, pre-tokenize, map
    bytes, then merge the lowest-ranked pair, leftmost first, until none."""
    ids = {t: i for i, t in enumerate(tokens) if t is not None}
    ranks = {(a, b): r for r, (a, b) in enumerate(merges)}
    table = B.byte_to_symbol()
    out = []
    parts = regex.split("(" + P.python_literal_alternation(P.SPECIAL_TOKENS) + ")", text)
    for k, part in enumerate(parts):
        if not part:
            continue
        if k % 2 == 1:
            out.append(ids[part])
            continue
        for piece in regex.findall(PY_PIECE, part):
            for sub in regex.findall(r"\p{N}|\P{N}+", piece):
                syms = [table[b] for b in sub.encode("utf-8")]
                while len(syms) > 1:
                    best = min(((ranks.get((x, y), 1 << 60), i) for i, (x, y) in enumerate(zip(syms, syms[1:]))))
                    if best[0] == 1 << 60:
                        break
                    i = best[1]
                    syms[i:i + 2] = [syms[i] + syms[i + 1]]
                out.extend(ids[s] for s in syms)
    return out


def model(spark, sf):
    return MS.read_model_tables(spark, os.path.join(sf, "tok_vocab.parquet"), os.path.join(sf, "tok_merges.parquet"))


def test_stored_model_is_consistent(spark, sf_small):
    assert MS.validate(model(spark, sf_small)).count() == 0


def test_large_batches_are_encoded_in_parts():
    """Of a batch of many documents, some are worked on at a time."""
    tokens, ids = ["<m>", "a", "b", "Ġ", "ab"], pa.list_(pa.struct([("sid", pa.int32()), ("piece", pa.string())]))
    docs = [[{"sid": None, "piece": " ab"}, {"sid": 0, "piece": None}, {"sid": None, "piece": "ba"}], None, []] * 1000
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(docs, ids)], names=["id", "units"])
    model = SimpleNamespace(value=(tokens, [("a", "b")], dict(enumerate(B.byte_to_symbol()))))
    out = list(bpe_merge.arrow_encoder(model, "units", ["id"], 9)([batch]))
    assert max(b.num_rows for b in out) <= bpe_merge.DOCUMENTS_AT_ONCE
    table = pa.Table.from_batches(out)
    assert table["id"].to_pylist() == list(range(3000))
    assert table["ids"].to_pylist() == [[3, 4, 0, 2, 1], [], []] * 1000
