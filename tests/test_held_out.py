from tokenloom.plans import corpus, tokenizer


def test_held_out_is_eligible_minus_admitted(spark, sf_small):
    got = {r["domain"]: r for r in tokenizer.held_out_compression(spark, sf_small).collect()}
    eligible = corpus.union_sources(spark, sf_small).groupBy("domain").count().collect()
    admitted = {r["domain"]: r["count"] for r in corpus.mixed_corpus(spark, sf_small).groupBy("domain").count().collect()}
    for r in eligible:
        held = r["count"] - admitted.get(r["domain"], 0)
        if held == 0:
            assert r["domain"] not in got
        else:
            assert got[r["domain"]]["docs"] == held
