import os
import random

import pytest
from tokenizers import Tokenizer

from tokenloom.llm.byte_pairs import BytePairs, decode, encode, encode_and_decode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    r = random.Random(4)
    odd = ["", " ", "I'll can't 'S  two\n\n\tx ", "a<|endoftext|>b", "<|endoftext|>", "½ ² Ⅷ 漢字 🙂👍🏽", "\x00\x1c\x85 e", "z" * 3000]
    ranges = [(32, 127), (160, 0x600), (0x2000, 0x3100), (0x1F300, 0x1F700)]
    return odd + ["".join(chr(r.randrange(*r.choice(ranges))) for _ in range(r.randrange(200))) for _ in range(200)]


def test_same_ids_as_the_tokenizers_library(spark, path):
    theirs = Tokenizer.from_file(path)
    rows = list(enumerate([*texts(), None]))
    df = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], "doc_id int, text string, ids string, extra int")
    encoded = encode(df, path)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert got == {i: theirs.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    back = {r.doc_id: r.text for r in decode(encoded, path).collect()}
    assert back == {i: t or "" for i, t in rows}
    both = encode_and_decode(df, path)
    assert both.columns == ["doc_id", "text", "extra", "ids", "decoded"]
    assert {r.doc_id: (r.ids, r.decoded) for r in both.collect()} == {i: (got[i], t or "") for i, t in rows}


def test_ids_that_split_a_character(path):
    ours, theirs = BytePairs(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    ids = ours.encode("🙂é漢")
    for i in range(len(ids)):
        assert ours.decode(ids[i:]) == theirs.decode(ids[i:].tolist(), skip_special_tokens=False)


def test_empty_table(spark, path):
    assert encode(spark.createDataFrame([], "text string"), path).collect() == []
