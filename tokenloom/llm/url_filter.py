"""Block or allow web addresses by stated rules and by rules mined from them.

A stated rule covers a host with its subdomains, and a path prefix.  Addresses
that no rule covers are judged by association rules: FP-growth finds
combinations of address tokens that go with blocked addresses.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BLOCKED = "is blocked"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty where there is none."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct host names above an address (``host a.org``, ``host org``),
    its host's first label, the parts of its path and the names in its query.
    Parts with digits are left out: they name single pages."""
    labels = F.split(host_of(url), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda i: F.concat(F.lit("host "), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    first = F.array(F.concat(F.lit("label "), labels[0]))
    parts = F.transform(F.split(path_of(url), "/"), lambda x: F.concat(F.lit("path "), x))
    query = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]*)"), 1),
                        lambda x: F.concat(F.lit("query "), x))
    return F.array_distinct(F.filter(F.concat(above, first, parts, query), lambda x: ~x.rlike(r"[0-9]|^\w+ $")))


def stated_rule(url: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that covers an address, and its verdict; else nulls.

    ``rules`` has verdicts by rule: a host, then a path from its first ``/``.
    """
    host, path = host_of(url), path_of(url)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):  # later ones win
        name, slash, rest = text.partition("/")
        covers = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule = F.when(covers, F.lit(text)).otherwise(rule)
        verdict = F.when(covers, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with blocked addresses.

    ``labelled`` has url and blocked (boolean).  Returns items (the tokens), key
    (the rarest of them), support (share of all labelled addresses that have the
    tokens and are blocked) and confidence (share of those with the tokens that
    are blocked), both at least as given.  A support of s leaves at most
    tokens / s frequent tokens, whatever the number of addresses.
    """
    flag = F.when(F.col("blocked"), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = labelled.where("blocked is not null").select(F.concat(url_tokens(F.col("url")), flag).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    counts = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("key"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0] == _BLOCKED).select(
        F.array_sort("antecedent").alias("items"), "support", "confidence")
    return (rules.withColumn("key", F.explode("items")).join(counts, "key").groupBy("items")
            .agg(F.min_by("key", F.struct("freq", "key")).alias("key"), F.first("support").alias("support"),
                 F.first("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: dict[str, str], support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """Judge every row of ``pages`` by its url.

    Returns the columns of ``pages`` (other than those named here) with host,
    path, rule (the stated rule that covers the address, or null), verdict and
    confidence.  The verdict is the stated rule's; without one it is ``block``
    where a mined rule applies, with the highest confidence of such rules, else
    ``allow``.  Rules are mined from all addresses; one that no stated rule
    covers counts as not blocked, so it weighs against rules that are too wide.
    A null address, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows are judged alike.
    """
    url = F.col("url")
    rule, verdict = stated_rule(url, rules)
    given = pages.drop("host", "path", "rule", "verdict", "confidence", "tokens").select(
        "*", host_of(url).alias("host"), path_of(url).alias("path"), rule.alias("rule"), verdict.alias("verdict"),
        url_tokens(url).alias("tokens"))
    blocked = F.coalesce(F.col("verdict") == "block", F.lit(False))
    mined = mine_rules(given.select("url", blocked.alias("blocked")), support, confidence)
    # Each rule is listed under its rarest token; the address must have the others too.
    hits = (given.where("rule is null").select("tokens").distinct().withColumn("key", F.explode("tokens"))
            .join(mined, "key").where(F.size(F.array_except("items", "tokens")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))
    judged = given.join(hits, "tokens", "left").drop("tokens")
    confidence = F.when(F.col("rule").isNull(), F.col("confidence"))
    return judged.withColumn("confidence", confidence).withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")))
