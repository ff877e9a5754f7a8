from tokenloom.llm.url_filter import judge_urls, mine_rules

RULES = {"org/": "allow", "a.org/x/": "block", "b.a.org/x/": "allow", "net/bad/": "block"}


def test_longest_rule_wins(spark):
    cases = [  # url, host, path, rule, verdict
        ("http://A.org/x/1?q#f", "a.org", "/x/1", "a.org/x/", "block"),
        ("http://c.a.org/x/", "c.a.org", "/x/", "a.org/x/", "block"),
        ("https://b.a.org/x/y", "b.a.org", "/x/y", "b.a.org/x/", "allow"),
        ("https://aa.org/x/y", "aa.org", "/x/y", "org/", "allow"),
        ("http://a.org?u=http://n.net/bad/", "a.org", "", None, None),
        ("http://n.net/BAD/", "n.net", "/BAD/", None, None),
        ("no address", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    df = spark.createDataFrame([(i, c[0], "mine") for i, c in enumerate(cases)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, RULES).collect()}
    for i, (_, *wanted) in enumerate(cases):  # None: for mined rules to say
        assert list(got[i]) == [*wanted[:3], wanted[3] or got[i][3]]


def test_mined_rules_match_counts_by_hand(spark):
    # Made-up addresses: "ads" under /shop/ is blocked, alone it mostly isn't.
    urls = ([("http://s%d.org/shop/ads/%d" % (i % 3, i), True) for i in range(40)]
            + [("http://t.org/news/ads/%d" % i, False) for i in range(50)]
            + [("http://t.org/shop/%d" % i, i < 5) for i in range(30)])
    rules = mine_rules(spark.createDataFrame(urls, "url string, blocked boolean"), 0.05, 0.9).collect()
    found = {tuple(r["items"]): r for r in rules}
    assert abs(found[("path ads", "path shop")].confidence - 1) < 1e-9
    assert ("path ads",) not in found and ("path shop",) not in found

    for items, r in found.items():  # every rule, counted again from the addresses
        def has(url, item):
            kind, _, name = item.partition(" ")
            host, _, path = url[7:].partition("/")
            return {"path": name in path.split("/"), "label": host.split(".")[0] == name,
                    "host": host.endswith("." + name)}[kind]
        hit = [blocked for url, blocked in urls if all(has(url, i) for i in items)]
        assert abs(sum(hit) / len(hit) - r.confidence) < 1e-9 and r.confidence >= 0.9
        assert abs(sum(hit) / len(urls) - r.support) < 1e-9 and r.support >= 0.05
        assert r.key in items


def test_mined_rules_judge_what_no_stated_rule_covers(spark):
    urls = ["http://x%s.net/bad/" % "abcd"[i % 4] for i in range(40)] + ["http://y.org/good/"] * 40
    df = spark.createDataFrame([(u,) for u in [*urls, "http://z.com/bad/", "http://z.com/good/"]], "url string")
    got = {r.url: r.verdict for r in judge_urls(df, RULES).collect()}
    assert (got["http://z.com/bad/"], got["http://z.com/good/"]) == ("block", "allow")
    assert judge_urls(df.limit(0), RULES).collect() == []


def test_uncovered_addresses_weigh_against_wide_rules(spark):
    # All covered .net addresses are blocked, but most of .net isn't covered.
    urls = ["http://x.net/bad/"] * 40 + ["http://y.net/fine/"] * 60 + ["http://z.org/fine/"] * 40
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES)
    assert {(r.url, r.verdict) for r in got.collect()} == {
        ("http://x.net/bad/", "block"), ("http://y.net/fine/", "allow"), ("http://z.org/fine/", "allow")}
