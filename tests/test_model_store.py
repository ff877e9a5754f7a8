import os
import tempfile

import pytest

from tokenloom.functions import byte_alphabet as B
from tokenloom.functions import patterns as P
from tokenloom.sources import model_store as MS


def _render_and_read(spark, model):
    path = os.path.join(tempfile.mkdtemp(prefix="tokenloom-json-"), "tokenizer_json")
    MS.tokenizer_json(model).coalesce(1).write.text(path)
    return MS.read_tokenizer_json(spark, path)


def test_json_round_trip_of_stored_model(spark, sf_small):
    stored = MS.read_model_tables(spark, os.path.join(sf_small, "tok_vocab.parquet"),
                                  os.path.join(sf_small, "tok_merges.parquet"))
    back = _render_and_read(spark, stored)
    assert sorted(back.vocab.collect()) == sorted(stored.vocab.collect())
    assert sorted(back.merges.collect()) == sorted(stored.merges.collect())


def test_json_round_trip_of_symbols_that_need_escaping(spark):
    # A tiny model whose tokens hold quotes, backslashes, line-break symbols
    # and non-ASCII symbols, all of which JSON must escape or encode.
    syms = list(B.symbols_in_order())
    tokens = list(P.SPECIAL_TOKENS) + syms
    merged = ['"\\', "ĠĊ", "Ġé"]
    for t in merged:
        assert all(c in syms for c in t)
    vocab = [(i, t, "special" if i < len(P.SPECIAL_TOKENS) else "byte") for i, t in enumerate(tokens)]
    vocab += [(len(tokens) + i, t, "merge") for i, t in enumerate(merged)]
    merges = [(i, t[0], t[1:]) for i, t in enumerate(merged)]
    model = MS.Model(spark.createDataFrame(vocab, "token_id int, token string, kind string"),
                     spark.createDataFrame(merges, "merge_rank int, left_token string, right_token string"))
    back = _render_and_read(spark, model)
    assert sorted(back.vocab.collect()) == sorted(model.vocab.collect())
    assert sorted(back.merges.collect()) == sorted(model.merges.collect())
    assert MS.validate(back).count() == 0
