"""Byte budgets and deterministic mixing of ordered corpora.

Rules (``cum`` is the inclusive running byte sum in order, ``pre = cum -
n_bytes``):

* soft prefix: keep a row if it is the first or ``pre < target``; the row
  that crosses the target stays;
* hard cap: keep a row if ``cum <= target``; the first overflow closes the
  domain, so a later smaller row never fills the gap;
* stratified quota: a soft prefix per stratum at ``quota = target div
  n_strata``; a stratum is opened only while the kept bytes of earlier
  strata total less than the target, and shortfalls are not redistributed;
* weighted interleave: a domain's zero-based row ``k`` with weight ``w``,
  earlier weights ``o`` and total weight ``W`` goes to slot
  ``(k div w) * W + o + (k mod w)``.

All running sums use ``running_totals`` so no domain is processed in a
single task.  They run on a narrow key table (group, order key, bytes)
that is checkpointed once, so windows never carry document text; text is
attached to the admitted rows at the end by one join whose scan is limited
to the admitted key range.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tokenloom.operators.budget_scan import Extent, measure_within
from tokenloom.operators.prefix import running_totals
from tokenloom.session import checkpoint_root

GROUP = ["domain", "stratum_rank"]
KEY = GROUP + ["seq"]
NARROW = ["domain", "stratum", "stratum_rank", "seq", "n_bytes"]


def narrow_keys(docs: DataFrame, enough: Mapping[str, int], strata: Mapping[str, tuple[str, ...]],
                extents: Mapping[str, Extent] | None) -> DataFrame:
    """The key and byte columns of ``docs``, stored so that the several budget
    passes read them once cleaned instead of re-cleaning text.

    With the ``extents`` of the domains' keys, documents are read only until each
    stratum has more than ``enough`` bytes; no budget rule looks beyond."""
    checkpoint_root(docs.sparkSession)
    if extents is None:
        return docs.select(*NARROW).checkpoint(eager=True)
    return measure_within(docs, NARROW, enough, {d: strata.get(d) or (d,) for d in extents}, extents)


def attach_text(admitted: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document text (and score) onto admitted key rows.

    The scan of ``docs`` is cut to the admitted key range of each group by
    literal bounds that reach Parquet; Spark chooses the join by size.  The
    admitted keys (bounded by the byte budget) are checkpointed first so the bound
    query and the join do not recompute the budget windows.
    """
    admitted = admitted.checkpoint(eager=True)
    per_group = admitted.groupBy(*GROUP).agg(F.max("seq").alias("_hi")).collect()
    if not per_group:
        return admitted.join(docs.select(*KEY, "text", "score"), KEY)
    cond = F.lit(False)
    for r in per_group:
        cond = cond | ((F.col("domain") == F.lit(r["domain"])) & (F.col("stratum_rank") == F.lit(r["stratum_rank"]))
                       & (F.col("seq") <= F.lit(r["_hi"])))
    wide = docs.filter(cond).select(*KEY, "text", "score")
    return wide.join(admitted, KEY)


@dataclass(frozen=True)
class DomainSpec:
    """One row of the mix specification."""

    domain: str
    domain_rank: int
    source_table: str
    ratio: float
    weight: int
    min_score: float | None = None
    min_chars: int | None = None
    strata: tuple[str, ...] | None = None


@dataclass(frozen=True)
class MixSpec:
    domains: tuple[DomainSpec, ...] = field(default_factory=tuple)

    @staticmethod
    def from_df(df: DataFrame) -> "MixSpec":
        """Read the (few-row) mix specification table."""
        rows = sorted(df.collect(), key=lambda r: r["domain_rank"])
        return MixSpec(tuple(
            DomainSpec(
                domain=r["domain"], domain_rank=int(r["domain_rank"]),
                source_table=r["source_table"], ratio=float(r["ratio"]),
                weight=int(r["weight"]),
                min_score=None if r["min_score"] is None else float(r["min_score"]),
                min_chars=None if r["min_chars"] is None else int(r["min_chars"]),
                strata=None if r["strata"] is None else tuple(r["strata"]),
            ) for r in rows))

    def get(self, domain: str) -> DomainSpec:
        for d in self.domains:
            if d.domain == domain:
                return d
        raise KeyError(domain)

    @property
    def total_weight(self) -> int:
        return sum(d.weight for d in self.domains)

    def weight_offset(self, domain: str) -> int:
        rank = self.get(domain).domain_rank
        return sum(d.weight for d in self.domains if d.domain_rank < rank)

    def targets(self, total_bytes: int) -> dict[str, int]:
        """Per-domain byte target ``floor(total x ratio)`` in double precision."""
        return {d.domain: int(math.floor(float(total_bytes) * d.ratio)) for d in self.domains}

    def n_strata(self, domain: str) -> int:
        s = self.get(domain).strata
        return len(s) if s else 1

    def quotas(self, total_bytes: int) -> dict[str, int]:
        t = self.targets(total_bytes)
        return {d.domain: t[d.domain] // self.n_strata(d.domain) for d in self.domains}


def by_domain(mapping: Mapping[str, object], default=None, col: str = "domain") -> Column:
    """A CASE expression mapping domain names to literal values."""
    expr = None
    for k, v in mapping.items():
        cond = F.col(col) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def domain_budgets(mix_spec_df: DataFrame, total_bytes: int) -> DataFrame:
    """Byte target per domain and equal quota per stratum."""
    n_strata = F.when(F.col("strata").isNull(), F.lit(1)).otherwise(F.size("strata"))
    target = F.floor(F.lit(float(total_bytes)) * F.col("ratio")).cast("long")
    return mix_spec_df.select(
        "domain",
        F.col("ratio").cast("double").alias("ratio"),
        F.col("weight").cast("int").alias("weight"),
        target.alias("target_bytes"),
        n_strata.cast("int").alias("n_strata"),
        (target.cast("long") / n_strata).cast("long").alias("stratum_quota"),
    )


def soft_prefix(docs: DataFrame, targets: Mapping[str, int], extents: Mapping[str, Extent] | None = None,
                **kw) -> DataFrame:
    """Soft byte limit per (domain, stratum): keeps the row crossing the
    target.  Adds ``cum`` (inclusive) and ``idx``."""
    t = by_domain(targets)
    rt = running_totals(narrow_keys(docs, targets, {}, extents), GROUP, "seq", "n_bytes",
                        live=lambda off, first: first | (off < t), **kw)
    return rt.filter((F.col("idx") == 0) | (F.col("cum") - F.col("n_bytes") < t))


def hard_cap(docs: DataFrame, targets: Mapping[str, int], extents: Mapping[str, Extent] | None = None,
             **kw) -> DataFrame:
    """Hard byte limit per (domain, stratum): ``cum <= target``."""
    t = by_domain(targets)
    rt = running_totals(narrow_keys(docs, targets, {}, extents), GROUP, "seq", "n_bytes",
                        live=lambda off, first: off <= t, **kw)
    return rt.filter(F.col("cum") <= t)


def _quota_then_open(docs: DataFrame, targets: Mapping[str, int], quotas: Mapping[str, int | None],
                     strata: Mapping[str, tuple[str, ...]] | None = None,
                     extents: Mapping[str, Extent] | None = None, **kw) -> DataFrame:
    """Per-stratum admission shared by the stratified quota and the mix.

    Domains with a quota get a soft prefix per stratum at that quota;
    domains without one keep every row for the later hard cap.  Strata are
    then opened in rank order while the kept bytes of earlier strata total
    less than the domain target.  Adds ``stratum_cum``, ``stratum_idx``,
    ``before_bytes`` and ``before_rows``.
    """
    t = by_domain(targets)
    q = by_domain({k: v for k, v in quotas.items() if v is not None})
    has_q = by_domain({k: v is not None for k, v in quotas.items()}, default=False)

    def live(off, first):
        return F.when(has_q, first | (off < q)).otherwise(off <= t)

    enough = {d: t if quotas.get(d) is None else quotas[d] for d, t in targets.items()}
    rt = running_totals(narrow_keys(docs, enough, strata or {}, extents), GROUP, "seq", "n_bytes", cum_col="stratum_cum",
                        idx_col="stratum_idx", live=live, **kw)
    kept = rt.filter(
        F.when(has_q, (F.col("stratum_idx") == 0) | (F.col("stratum_cum") - F.col("n_bytes") < q))
        .otherwise(F.col("stratum_cum") <= t)
    )
    per_stratum = kept.groupBy(*GROUP).agg(
        F.sum("n_bytes").alias("_sbytes"), F.count(F.lit(1)).alias("_srows")
    )
    earlier = Window.partitionBy("domain").orderBy("stratum_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    opened = per_stratum.select(
        *GROUP,
        F.coalesce(F.sum("_sbytes").over(earlier), F.lit(0)).cast("long").alias("before_bytes"),
        F.coalesce(F.sum("_srows").over(earlier), F.lit(0)).cast("long").alias("before_rows"),
    ).filter(F.col("before_bytes") < t)
    # One row per configured stratum: bounded by the mix specification.
    return kept.join(F.broadcast(opened), GROUP)


def stratified_quota(docs: DataFrame, targets: Mapping[str, int],
                     quotas: Mapping[str, int], **kw) -> DataFrame:
    """Soft quota per stratum, opening strata while the domain target is
    not reached.  Rows keep ``stratum_cum``."""
    return _quota_then_open(docs, targets, quotas, **kw)


def admit(docs: DataFrame, spec: MixSpec, total_bytes: int, **kw) -> DataFrame:
    """Key rows admitted to the mixed corpus, before slotting.

    Stratified domains get per-stratum soft quotas, then every domain gets a
    hard cap in ``(stratum_rank, seq)`` order.  Adds ``cum_bytes`` (inclusive
    within the domain) and ``k`` (zero-based position within the domain).
    """
    targets = spec.targets(total_bytes)
    quotas = {d.domain: (spec.quotas(total_bytes)[d.domain] if d.strata else None)
              for d in spec.domains}
    opened = _quota_then_open(docs, targets, quotas, {d.domain: d.strata for d in spec.domains}, **kw)
    t = by_domain(targets)
    return opened.select(
        *opened.columns,
        (F.col("before_bytes") + F.col("stratum_cum")).cast("long").alias("cum_bytes"),
        (F.col("before_rows") + F.col("stratum_idx")).cast("long").alias("k"),
    ).filter(F.col("cum_bytes") <= t)


def interleave_slot(spec: MixSpec, k: Column) -> Column:
    """Slot of a domain's k-th row in the weighted round robin."""
    w = by_domain({d.domain: d.weight for d in spec.domains})
    o = by_domain({d.domain: spec.weight_offset(d.domain) for d in spec.domains})
    total = F.lit(spec.total_weight)
    return (F.floor(k / w) * total + o + F.pmod(k, w)).cast("long")


def weighted_interleave(admitted: DataFrame, spec: MixSpec) -> DataFrame:
    """Adds ``slot``; ascending slot order is the output order."""
    return admitted.select(*admitted.columns, interleave_slot(spec, F.col("k")).alias("slot"))


def global_limit(mixed: DataFrame, total_bytes: int, spec: MixSpec) -> DataFrame:
    """Keep rows whose bytes before them, in slot order, are below the total.

    When the ratios sum to 1 or less no row can be removed, so the pass is
    skipped; otherwise it runs as a distributed running sum over slots.
    """
    if sum(d.ratio for d in spec.domains) <= 1.0:
        return mixed
    tmp = mixed.withColumn("_all", F.lit(0))
    rt = running_totals(tmp, ["_all"], "slot", "n_bytes", cum_col="_gcum", idx_col="_gidx",
                        live=lambda off, first: off < F.lit(total_bytes))
    return rt.filter(F.col("_gcum") - F.col("n_bytes") < F.lit(total_bytes)).drop("_all", "_gcum", "_gidx")


def mix_keys(docs: DataFrame, spec: MixSpec, total_bytes: int, **kw) -> DataFrame:
    """The mixed training corpus without its text: slot, domain, stratum,
    stratum_rank, seq, n_bytes, cum_bytes."""
    mixed = weighted_interleave(admit(docs, spec, total_bytes, **kw), spec)
    mixed = global_limit(mixed, total_bytes, spec)
    return mixed.select("slot", "domain", "stratum", "stratum_rank", "seq", "n_bytes", "cum_bytes")


def mix_corpus(docs: DataFrame, spec: MixSpec, total_bytes: int, **kw) -> DataFrame:
    """The mixed training corpus: slot, domain, stratum, seq, text, n_bytes,
    cum_bytes."""
    keys = mix_keys(docs, spec, total_bytes, **kw)
    return attach_text(keys, docs).select("slot", "domain", "stratum", "seq", "text", "n_bytes", "cum_bytes")
