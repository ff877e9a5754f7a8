"""Corpus jobs: scans, cleaning reports, budgets and the mixed corpus.

The total byte budget of a folder is ``300`` bytes per source row (the
three corpora together), so every budget binds at every scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tokenloom.functions import patterns as P
from tokenloom.functions import text as T
from tokenloom.operators import clean as C
from tokenloom.operators import mix as M
from tokenloom.operators.budget_scan import Extent, key_extent
from tokenloom.operators.prefix import running_totals
from tokenloom.session import table_path, work_dir
from tokenloom.sources import corpora as S
from tokenloom.sources.deliveries import read_deliveries

BYTES_PER_SOURCE_ROW = 300
SLOTS_A_RUN = 1 << 14
SOURCE_KINDS = {"math": "plain", "code": "stratified", "english": "scored"}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_spec(spark: SparkSession, data_dir: str) -> M.MixSpec:
    return M.MixSpec.from_df(read(spark, data_dir, "mix_spec"))


def total_bytes(spark: SparkSession, data_dir: str, spec: M.MixSpec | None = None,
                per_row: int = BYTES_PER_SOURCE_ROW) -> int:
    """``per_row`` x the rows of the source tables (Parquet footers give the
    counts); a missing table counts as empty."""
    spec = spec or load_spec(spark, data_dir)
    rows = 0
    for d in spec.domains:
        df = S.open_table(spark, table_path(data_dir, d.source_table))
        if df is not None:
            rows += df.count()
    return per_row * rows


def extents(spark: SparkSession, data_dir: str, spec: M.MixSpec, *domains: str) -> dict[str, Extent]:
    """The order keys of the domains' source tables (all by default), by which a
    mix reads no further than its budgets."""
    found = {}
    for d in spec.domains:
        path = table_path(data_dir, d.source_table)
        if (not domains or d.domain in domains) and S.open_table(spark, path) is not None:
            found[d.domain] = key_extent(spark, path, "file_id" if d.strata else "doc_id")
    return {d: e for d, e in found.items() if e is not None}


# ---------------------------------------------------------------- scans

def scan_source(spark: SparkSession, data_dir: str, spec: M.MixSpec, domain: str) -> DataFrame | None:
    """Scan the table a domain names, or None when it cannot be opened."""
    d = spec.get(domain)
    raw = S.open_table(spark, table_path(data_dir, d.source_table))
    if raw is None:
        return None
    if d.strata:
        return S.scan_stratified_source(raw, domain, d.strata, d.min_chars)
    if d.min_score is not None:
        return S.scan_scored_source(raw, domain, d.min_score)
    return S.scan_plain_source(raw, domain)


def _scan_or_empty(spark, data_dir, domain):
    spec = load_spec(spark, data_dir)
    out = scan_source(spark, data_dir, spec, domain)
    return (out if out is not None else S.empty_docs(spark)).select(*S.DOC_COLUMNS)


def scan_math_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The math corpus in the common layout, cleaned, no score filter."""
    return _scan_or_empty(spark, data_dir, "math")


def scan_code_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code files of the configured languages with their rank, cleaned, and
    at least ``min_chars`` stripped code points long."""
    return _scan_or_empty(spark, data_dir, "code")


def scan_web_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """English web prose at or above the minimum score, cleaned."""
    return _scan_or_empty(spark, data_dir, "english")


def union_sources(spark: SparkSession, data_dir: str, spec: M.MixSpec | None = None) -> DataFrame:
    """Bag union of every source the mix specification names; a source whose
    table does not exist contributes no rows."""
    spec = spec or load_spec(spark, data_dir)
    return S.union_sources(spark, [scan_source(spark, data_dir, spec, d.domain) for d in spec.domains])


def ingest_source_folders(spark: SparkSession, root: str, spec: M.MixSpec, report_dir: str | None = None) -> DataFrame:
    """Documents of corpora delivered in folders (see ``sources.deliveries``), cleaned
    and filtered like the source tables.  The absent folders are written as a table
    to ``report_dir``."""
    docs, absent = read_deliveries(spark, root, spec)
    absent.write.mode("overwrite").parquet(report_dir or work_dir(spark, "absent-folders"))
    return docs.drop("score")


# ------------------------------------------------------------- cleaning

def drop_blank_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_blank(read(spark, data_dir, "math_docs").select("doc_id", "text"))


def strip_nul_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.strip_nul(read(spark, data_dir, "web_docs").select("doc_id", "text"))


def repair_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read(spark, data_dir, "code_files").select("file_id", "content")
    return C.repair_utf8(df, "content", out="content_fixed", count_col="n_replaced").select(
        "file_id", "content_fixed", "n_replaced")


def fold_numerals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read(spark, data_dir, "math_docs").filter(F.col("text").isNotNull()).select("doc_id", "text")
    return C.fold_numerals(df, "text", count_col="n_folded")


def sanitize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sanitize_corpus(read(spark, data_dir, "math_docs").select("doc_id", "text"))


def filter_min_score(spark: SparkSession, data_dir: str, min_score: float = 3.0) -> DataFrame:
    return C.filter_min_score(read(spark, data_dir, "web_docs").select("doc_id", "score"), min_score)


def filter_min_length(spark: SparkSession, data_dir: str, min_chars: int = 20) -> DataFrame:
    df = C.sanitize_corpus(read(spark, data_dir, "code_files").select("file_id", "language", "content"),
                           "content")
    return C.filter_min_length(df, min_chars, "content").select(
        "file_id", "language", F.length(T.stripped(F.col("content"))).cast("int").alias("n_chars"))


def byte_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.sanitize_corpus(read(spark, data_dir, "web_docs").select("doc_id", "text"))
    return df.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                     T.utf8_bytes(F.col("text")).alias("n_bytes"))


def cleaning_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per source and rule (first rule that applies), and the
    survivors with their clean bytes."""
    spec = load_spec(spark, data_dir)
    parts = []
    for d in spec.domains:
        raw = S.open_table(spark, table_path(data_dir, d.source_table))
        if raw is None:
            continue
        text_col = "content" if "content" in raw.columns else "text"
        t = F.col(text_col)
        reason = F.when(t.isNull(), F.lit("null_text"))
        if d.strata:
            reason = reason.when(~F.col("language").isin(list(d.strata)), F.lit("out_of_strata"))
        if d.min_score is not None:
            reason = reason.when(~F.coalesce(S.score_passes(F.col("score"), d.min_score), F.lit(False)),
                                 F.lit("low_score"))
        reason = reason.when(~T.keep_clean(t), F.lit("blank"))
        if d.min_chars is not None:
            reason = reason.when(F.length(T.stripped(T.clean_text(t))) < d.min_chars, F.lit("too_short"))
        reason = reason.otherwise(F.lit("kept"))
        parts.append(raw.select(
            F.lit(d.domain).alias("domain"), reason.alias("reason"),
            T.utf8_bytes(T.clean_text(t)).alias("_b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("domain", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("reason") == "kept", F.col("_b"))), F.lit(0)).cast("long").alias("clean_bytes"),
    )


def code_language_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = load_spec(spark, data_dir)
    code = spec.get("code")
    min_chars = code.min_chars if code.min_chars is not None else 20
    raw = read(spark, data_dir, "code_files")
    c = F.col("content")
    eligible = T.keep_clean(c) & (F.length(T.stripped(T.clean_text(c))) >= min_chars)
    rank = F.array_position(F.array(*[F.lit(s) for s in code.strata]), F.col("language")) - 1
    return raw.groupBy("language").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce(eligible, F.lit(False))).alias("eligible"),
        F.coalesce(F.sum(F.when(eligible, T.utf8_bytes(T.clean_text(c)))), F.lit(0)).cast("long").alias("eligible_bytes"),
    ).withColumn("stratum_rank", F.when(rank >= 0, rank).cast("int"))


def score_filter_by_dump(spark: SparkSession, data_dir: str, min_score: float = 3.0) -> DataFrame:
    raw = read(spark, data_dir, "web_docs")
    passed = S.score_passes(F.col("score"), min_score) & T.keep_clean(F.col("text"))
    passed = F.coalesce(passed, F.lit(False))
    return raw.groupBy("dump").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(passed).alias("passed"),
        F.coalesce(F.sum(F.when(passed, T.utf8_bytes(T.clean_text(F.col("text"))))), F.lit(0)).cast("long").alias("passed_bytes"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.count_if(F.isnan("score")).alias("nan_scores"),
    )


def special_strings_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of the reserved marker strings in the cleaned sources (all
    languages, no score filter); they should not appear in training text."""
    spec = load_spec(spark, data_dir)
    parts = []
    for d in spec.domains:
        raw = S.open_table(spark, table_path(data_dir, d.source_table))
        if raw is None:
            continue
        text_col = "content" if "content" in raw.columns else "text"
        parts.append(C.sanitize_corpus(raw.select(F.col(text_col).alias("text")))
                     .select(F.lit(d.domain).alias("domain"), "text"))
    docs = parts[0]
    for p in parts[1:]:
        docs = docs.unionByName(p)
    counts = F.array(*[
        F.struct(F.lit(m).alias("marker"),
                 ((F.length("text") - F.length(F.replace(F.col("text"), F.lit(m), F.lit(""))))
                  / len(m)).cast("long").alias("n"))
        for m in P.SPECIAL_TOKENS])
    return (docs.select("domain", F.inline(counts)).filter(F.col("n") > 0)
            .groupBy("domain", "marker")
            .agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("docs")))


# -------------------------------------------------------------- budgets

def domain_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = load_spec(spark, data_dir)
    return M.domain_budgets(read(spark, data_dir, "mix_spec"), total_bytes(spark, data_dir, spec))


def soft_byte_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math corpus prefix up to its target, keeping the row that crosses it."""
    spec = load_spec(spark, data_dir)
    targets = spec.targets(total_bytes(spark, data_dir, spec))
    out = M.soft_prefix(scan_math_source(spark, data_dir), {"math": targets["math"]}, extents(spark, data_dir, spec, "math"))
    return out.select("seq", "n_bytes", F.col("cum").alias("cum_bytes"))


def hard_byte_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """English prose prefix strictly within its target."""
    spec = load_spec(spark, data_dir)
    targets = spec.targets(total_bytes(spark, data_dir, spec))
    out = M.hard_cap(scan_web_source(spark, data_dir), {"english": targets["english"]},
                     extents(spark, data_dir, spec, "english"))
    return out.select("seq", "n_bytes", F.col("cum").alias("cum_bytes"))


def stratified_code_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = load_spec(spark, data_dir)
    tb = total_bytes(spark, data_dir, spec)
    out = M.stratified_quota(scan_code_source(spark, data_dir),
                             {"code": spec.targets(tb)["code"]}, {"code": spec.quotas(tb)["code"]},
                             strata={"code": spec.get("code").strata}, extents=extents(spark, data_dir, spec, "code"))
    return out.select("stratum", "stratum_rank", "seq", "n_bytes", "stratum_cum")


def mixed_corpus(spark: SparkSession, data_dir: str, total: int | None = None) -> DataFrame:
    """The mixed training corpus as a lazy plan (see ``build_training_corpus``)."""
    spec = load_spec(spark, data_dir)
    total = total_bytes(spark, data_dir, spec) if total is None else total
    return M.mix_corpus(union_sources(spark, data_dir, spec), spec, total, extents=extents(spark, data_dir, spec))


def mixed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixed corpus has, with their sizes but no text."""
    spec = load_spec(spark, data_dir)
    return M.mix_keys(union_sources(spark, data_dir, spec), spec, total_bytes(spark, data_dir, spec),
                      extents=extents(spark, data_dir, spec))


def weighted_interleave(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = load_spec(spark, data_dir)
    admitted = M.admit(union_sources(spark, data_dir, spec), spec, total_bytes(spark, data_dir, spec),
                       extents=extents(spark, data_dir, spec))
    return M.weighted_interleave(admitted, spec).select("domain", "seq", "k", "slot")


def build_training_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          total: int | None = None) -> DataFrame:
    """Scan, clean, filter, budget and interleave the three corpora, and write the
    mixed corpus as a Parquet table, each run of slots in order in one file.

    ``total`` is the corpus size in bytes, by default in proportion to the sources.
    Jobs that train or encode take the table that this returns as ``mixed``."""
    out_dir = out_dir or work_dir(spark, "mixed-corpus")
    run = F.floor(F.col("slot") / SLOTS_A_RUN)
    (mixed_corpus(spark, data_dir, total).repartition(run).sortWithinPartitions("slot")
     .write.mode("overwrite").parquet(out_dir))
    return spark.read.parquet(out_dir)


# -------------------------------------------------------------- reports

def mix_report(spark: SparkSession, data_dir: str, mixed: DataFrame | None = None) -> DataFrame:
    """Rows, bytes and share of target per domain, plus an overall row."""
    spec = load_spec(spark, data_dir)
    tb = total_bytes(spark, data_dir, spec)
    mixed = mixed if mixed is not None else mixed_keys(spark, data_dir)
    budgets = M.domain_budgets(read(spark, data_dir, "mix_spec"), tb).select("domain", "target_bytes")
    agg = mixed.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_bytes").alias("bytes"))
    per = budgets.join(agg, "domain", "left").select(
        "domain",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        "target_bytes")
    overall = per.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).select(
        F.lit(None).cast("string").alias("domain"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.lit(tb).cast("long").alias("target_bytes"))
    return per.unionByName(overall).withColumn(
        "share", F.when(F.col("target_bytes") != 0, F.col("bytes") / F.col("target_bytes")).cast("double"))


def stratum_coverage(spark: SparkSession, data_dir: str, mixed: DataFrame | None = None) -> DataFrame:
    spec = load_spec(spark, data_dir)
    tb = total_bytes(spark, data_dir, spec)
    code = spec.get("code")
    mixed = mixed if mixed is not None else mixed_keys(spark, data_dir)
    strata = spark.createDataFrame([(s, i) for i, s in enumerate(code.strata)],
                                   "stratum string, stratum_rank int")
    agg = mixed.filter(F.col("domain") == "code").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n_bytes").alias("bytes"))
    return strata.join(agg, "stratum", "left").select(
        "stratum", "stratum_rank",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.lit(spec.quotas(tb)["code"]).cast("long").alias("quota"),
        (F.coalesce("files", F.lit(0)) > 0).alias("active"))


def progress_marks(spark: SparkSession, data_dir: str, every: int = 5000,
                   mixed: DataFrame | None = None) -> DataFrame:
    """Cumulative rows and bytes per domain at every ``every``-th row of the
    mixed corpus in slot order, and at the last row."""
    spec = load_spec(spark, data_dir)
    mixed = mixed if mixed is not None else mixed_keys(spark, data_dir)
    numbered = running_totals(mixed.select("slot", "domain", "n_bytes").withColumn("_all", F.lit(0)),
                              ["_all"], "slot", "n_bytes", cum_col="_c", idx_col="_i")
    pos = F.col("_i") + 1
    per_bucket = numbered.groupBy(F.ceil(pos / every).alias("_b")).agg(
        F.max(pos).alias("mark"),
        *[F.count_if(F.col("domain") == d.domain).alias(f"{d.domain}_rows") for d in spec.domains],
        *[F.coalesce(F.sum(F.when(F.col("domain") == d.domain, F.col("n_bytes"))), F.lit(0)).alias(f"{d.domain}_bytes")
          for d in spec.domains])
    upto = Window.orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for d in ("math", "code", "english"):
        for m in ("rows", "bytes"):
            name = f"{d}_{m}"
            src = F.col(name) if name in per_bucket.columns else F.lit(0)
            cols.append(F.sum(src).over(upto).cast("long").alias(name))
    return per_bucket.select(F.col("mark").cast("long").alias("mark"), *cols)


def repo_contribution(spark: SparkSession, data_dir: str, mixed: DataFrame | None = None) -> DataFrame:
    """Files and bytes each repository contributes to the code domain."""
    mixed = mixed if mixed is not None else mixed_keys(spark, data_dir)
    code = mixed.filter(F.col("domain") == "code").select(F.col("seq").alias("file_id"), "n_bytes")
    files = read(spark, data_dir, "code_files").select("file_id", "repo_name")
    per_repo = code.join(files, "file_id").groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n_bytes").cast("long").alias("bytes"))
    total = code.agg(F.sum("n_bytes")).first()[0] or 0
    return per_repo.withColumn(
        "share", F.when(F.lit(total) > 0, F.col("bytes") / F.lit(total)).cast("double"))


# ------------------------------------------------ SQL statements of results
# DuckDB SQL over the tables registered as views under their own names.

FILTER_MIN_SCORE_SQL = """
SELECT doc_id, score FROM web_docs
WHERE score IS NOT NULL AND (isnan(score) OR score >= 3.0)
"""

DOMAIN_BUDGETS_SQL = """
WITH t AS (
  SELECT 300 * ((SELECT count(*) FROM math_docs) + (SELECT count(*) FROM code_files)
                + (SELECT count(*) FROM web_docs)) AS total
)
SELECT domain, ratio, weight,
       CAST(floor(CAST(t.total AS DOUBLE) * ratio) AS BIGINT) AS target_bytes,
       CAST(coalesce(len(strata), 1) AS INTEGER) AS n_strata,
       CAST(floor(CAST(t.total AS DOUBLE) * ratio) AS BIGINT) // coalesce(len(strata), 1) AS stratum_quota
FROM mix_spec, t
"""
