import random

from tokenloom.functions import byte_alphabet as B
from tokenloom.operators import train as TR
from tokenloom.operators.merge_log import SCHEMA
from tokenloom.operators.word_slice import WordSlice


def naive_bpe(words, vocab_size, min_frequency=2):
    """One merge at a time over the whole word table."""
    tokens = TR.base_vocabulary()
    ids = {t: i for i, t in enumerate(tokens)}
    table = [([ids[c] for c in w], f) for w, f in words]
    merges = []
    while len(tokens) < vocab_size:
        counts = {}
        for syms, f in table:
            for a, b in zip(syms, syms[1:]):
                counts[(a, b)] = counts.get((a, b), 0) + f
        if not counts:
            break
        (a, b), c = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        if c < min_frequency:
            break
        tok = tokens[a] + tokens[b]
        new = ids.get(tok)
        if new is None:
            new = len(tokens)
            tokens.append(tok)
            ids[tok] = new
        merges.append((a, b, new, tok, c))
        out = []
        for syms, f in table:
            res, i = [], 0
            while i < len(syms):
                if i + 1 < len(syms) and syms[i] == a and syms[i + 1] == b:
                    res.append(new)
                    i += 2
                else:
                    res.append(syms[i])
                    i += 1
            out.append((res, f))
        table = out
    return merges


def spark_bpe(spark, words, vocab_size, **kw):
    df = spark.createDataFrame(words, "word string, freq long")
    res = TR.train_bpe(spark, df, vocab_size, **kw)
    return [(m[1], m[2], m[3], m[4], m[5]) for m in res.merges]


def test_fixture_merges(spark):
    words = [("low", 5), ("lower", 2), ("newest", 6), ("widest", 3)]
    got = [(tok, f) for *_, tok, f in spark_bpe(spark, words, 1000)]
    assert got == [("es", 9), ("est", 9), ("lo", 7), ("low", 7), ("ew", 6), ("new", 6), ("newest", 6),
                   ("dest", 3), ("idest", 3), ("widest", 3), ("er", 2), ("lower", 2)]
    assert [(t, f) for *_, t, f in spark_bpe(spark, [("aaa", 1)], 1000)] == [("aa", 2)]
    assert [(t, f) for *_, t, f in spark_bpe(spark, [("aaaaa", 2)], 1000)] == [("aa", 8), ("aaa", 2), ("aaaaa", 2)]
    assert spark_bpe(spark, [("ab", 1)], 1000) == []


def test_batched_equals_sequential(spark):
    rng = random.Random(7)
    alphabet = "abcdeĠ"
    for trial in range(3):
        words = {}
        for _ in range(60):
            w = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9)))
            words[w] = words.get(w, 0) + rng.randint(1, 5)
        words = sorted(words.items())
        want = naive_bpe(words, 263 + 40)
        got = spark_bpe(spark, words, 263 + 40, checkpoint_every=3)
        assert got == want, trial


def random_words(seed, n=200, alphabet="abcdeĠ"):
    rng = random.Random(seed)
    words = {}
    for _ in range(n):
        w = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))
        words[w] = words.get(w, 0) + rng.randint(1, 9)
    return sorted(words.items())


def test_slices_of_any_size_equal_sequential(spark):
    """Slices that hold a few words, most words and all words."""
    for seed, size in enumerate((15, 80, 150, 10_000)):
        words = random_words(seed)
        assert spark_bpe(spark, words, 10_000, slice_words=size) == naive_bpe(words, 10_000), size


def test_slice_knows_when_others_may_come_first():
    part = WordSlice([([1, 2, 3], 5), ([1, 2], 4)], unseen=5)
    assert part.best() == (1, 2, 9)
    part.merge(1, 2, 9, reused=False)
    assert part.words == [[9, 3], [9]] and part.best() is None
    part = WordSlice([([1, 2, 3], 5), ([1, 2], 4), ([6, 7], 8)], unseen=1)
    part.merge(1, 2, 9, reused=True)  # 9 may also stand before 3 elsewhere
    assert part.best() == (6, 7, 8)
    part.merge(6, 7, 10, reused=False)
    assert part.best() is None


def test_broken_off_training_goes_on(spark, tmp_path):
    words = random_words(11)
    want, log = naive_bpe(words, 10_000), str(tmp_path / "log")
    for most, done in ((30, 30), (1, 31)):
        assert len(spark_bpe(spark, words, 10_000, slice_words=60, log=log, most_merges=most)) == done
    # An entry of which only a part was written does not count.
    rows = [(31, 7, 8, 900, "no", 3, 2, 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{log}/entry=31")
    df = spark.createDataFrame(words, "word string, freq long")
    res = TR.train_bpe(spark, df, 10_000, slice_words=60, log=log)
    assert [m[1:] for m in res.merges] == want and res.complete
    assert res.runs == [1] * 30 + [2] + [3] * (len(want) - 31)
    assert [m[1:] for m in TR.train_bpe(spark, df, 10_000, log=log).merges] == want


def test_choose_batch_rules():
    tokens = TR.base_vocabulary()
    ids = {t: i for i, t in enumerate(tokens)}
    a, b, c, d = (ids[x] for x in "abcd")
    # (c, a) would overlap the accepted (a, b): stop before it.
    batch = TR.choose_batch([(a, b, 9), (c, d, 8), (c, a, 7), (d, d, 6)], tokens, ids)
    assert [(x[0], x[1]) for x in batch] == [(a, b), (c, d)]
    # a self pair ends the batch after it.
    batch = TR.choose_batch([(a, a, 9), (c, d, 8)], tokens, ids)
    assert [(x[0], x[1]) for x in batch] == [(a, a)]
    assert all(len(s) == 1 for s in B.symbols_in_order())


def test_training_job_reuses_a_finished_model(spark, sf_small, tmp_path, monkeypatch):
    from tokenloom.plans import tokenizer

    out = str(tmp_path / "model")
    first = tokenizer.train_tokenizer_job(spark, sf_small, vocab_size=263 + 12, out_dir=out).collect()
    assert first[0]["status"] == "complete"

    def refuse(*a, **k):
        raise AssertionError("a finished model for the same settings must be reused")

    monkeypatch.setattr(TR, "train_bpe", refuse)
    again = tokenizer.train_tokenizer_job(spark, sf_small, vocab_size=263 + 12, out_dir=out).collect()
    assert [r["run_id"] for r in again] == [r["run_id"] for r in first]
    monkeypatch.undo()
    # Other settings in the same folder train a new model beside the first.
    other = tokenizer.train_tokenizer_job(spark, sf_small, vocab_size=263 + 13, out_dir=out).collect()
    assert other[0]["vocab_size_target"] == 263 + 13 and other[0]["run_id"] != first[0]["run_id"]
    monkeypatch.setattr(TR, "train_bpe", refuse)
    back = tokenizer.train_tokenizer_job(spark, sf_small, vocab_size=263 + 12, out_dir=out).collect()
    assert [r["run_id"] for r in back] == [r["run_id"] for r in first]


def test_words_of_a_broken_off_run_are_not_counted_again(spark, sf_small, tmp_path, monkeypatch):
    from tokenloom.plans import tokenizer

    out, size = str(tmp_path / "model"), 263 + 12
    words = f"{out}/words-{tokenizer.settings_fingerprint(spark, sf_small, size, 2)}"
    # Counts that were never finished; the word is made up for the test.
    half = spark.createDataFrame([("zzzz", 10**9, 4)], "word string, freq long, n_symbols int")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{words}/half")
    assert tokenizer.train_tokenizer_job(spark, sf_small, vocab_size=size, out_dir=out, most_merges=5) is None

    def refuse(*a, **k):
        raise AssertionError("the stored counts must be used")

    with monkeypatch.context() as m:
        m.setattr(tokenizer, "mixed_corpus", refuse)
        run = tokenizer.train_tokenizer_job(spark, sf_small, vocab_size=size, out_dir=out).first()
    tokens = spark.read.parquet(f"{out}/run-{run['run_id']}/vocab").orderBy("token_id").collect()[-12:]
    assert [r["token"] for r in tokens] == [m["token"] for m in
                                            tokenizer.train_bpe(spark, sf_small, vocab_size=size).orderBy("rank").collect()]


def test_trained_vocabulary_is_the_stored_one(spark, sf_small, tmp_path):
    from tokenloom.plans import tokenizer

    size, out = TR.N_SPECIAL + 256 + 12, str(tmp_path / "model")
    rows = tokenizer.trained_vocabulary(spark, sf_small, vocab_size=size, out_dir=out).orderBy("token_id").collect()
    assert [r["token_id"] for r in rows] == list(range(size))
    assert [r["kind"] for r in rows] == ["special"] * TR.N_SPECIAL + ["byte"] * 256 + ["merge"] * 12
    merges = tokenizer.train_bpe(spark, sf_small, vocab_size=size).orderBy("rank").collect()
    assert [r["token"] for r in rows[-12:]] == [m["token"] for m in merges]


def test_fingerprint_follows_content(spark, tmp_path):
    """Other text or other ratios, with as many rows, are other inputs."""
    from tokenloom.plans import tokenizer as Q

    def digest(name, text, ratio, order=1):
        folder = str(tmp_path / name)
        rows = [(1, text), (2, "same"), (2, "same")][::order]
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/math_docs.parquet")
        spark.createDataFrame([("math", ratio)], "domain string, ratio double").write.parquet(f"{folder}/mix_spec.parquet")
        return Q.settings_fingerprint(spark, folder, 300, 2)

    first = digest("a", "old", 0.4)
    assert digest("b", "old", 0.4, order=-1) == first
    assert len({first, digest("c", "new", 0.4), digest("d", "old", 0.7)}) == 3


def test_a_round_adds_one_partition(spark, monkeypatch):
    # Each round in a slice puts its words back; a partition for every core would pile up.
    sizes = []
    monkeypatch.setattr(TR._RoundTables, "write", lambda self, df, name, write=TR._RoundTables.write: (
        sizes.append(df.rdd.getNumPartitions()) if name != "words" else None) or write(self, df, name))
    words = spark.createDataFrame([("abcabd", 9), ("abcx", 7), ("bcdx", 5), ("cdab", 3)], "word string, freq long")
    res = TR.train_bpe(spark, words, vocab_size=280, checkpoint_every=1)
    assert len(res.merges) > 3 and len(sizes) > 1
    assert all(after <= before + 1 for before, after in zip(sizes, sizes[1:]))
