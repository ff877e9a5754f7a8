import random
from itertools import accumulate

import pytest
from tokenloom.operators.prefix import running_totals


def hashed(r):
    return [r.randrange(-2**63, 2**63) for _ in range(500)] + [-2**63, 2**63 - 1]


def one_distant(r):
    return [*range(500), 2**62]


@pytest.mark.parametrize("keys", [hashed, one_distant])
def test_totals_for_keys_of_any_spread(spark, keys):
    r = random.Random(3)
    rows = [(g, k, r.randrange(100)) for g in ("a", "b") for k in keys(r)]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k long, n long")
    got = {(x.g, x.k): (x.cum, x.idx) for x in running_totals(df, ["g"], "k", "n", partitions=8).collect()}
    expected = {}
    for g in ("a", "b"):
        own = sorted(x[1:] for x in rows if x[0] == g)
        expected |= {(g, k): (c, i) for i, ((k, _), c) in enumerate(zip(own, accumulate(n for _, n in own)))}
    assert got == expected


def test_a_distant_key_leaves_buckets_even(spark):
    df = spark.createDataFrame([(0, k, 1) for k in one_distant(None)], "g int, k long, n long")
    seen = []

    def live(offset, first):
        seen.append(offset)
        return offset < 100

    kept = running_totals(df, ["g"], "k", "n", partitions=10, live=live).count()
    assert seen and 100 <= kept < 250  # whole buckets, of about 50 rows each


def test_an_empty_table_has_no_totals(spark):
    assert running_totals(spark.createDataFrame([], "g int, k long, n long"), ["g"], "k", "n").collect() == []
