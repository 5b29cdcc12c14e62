"""Profiles of the raw inputs: replicate noise, agreement between screening
sources, feature missingness, drug coverage, matrix density, correlations
between measures, arrival delays and input-rule checks.

Every profile is a grouped aggregate with partial aggregation; the only
joins are on (cell, drug) keys, on the type map (one row per listing) or
between per-group summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.functions.numeric import nan_to_null, pearson
from pairlab.functions.timeparts import days_between
from pairlab.operators.features import descriptor_cells, gene_columns
from pairlab.operators.quantiles import exact_quantiles
from pairlab.sources.tables import MEASURES

LATE_DAYS = 90.0
AUC_RANGE = (0.0, 1.5)


def replicate_variability(response: DataFrame) -> DataFrame:
    """Per (cell, drug) with two or more distinct rows carrying auc: the
    number of rows and sources and the spread of auc."""
    rows = response.where(F.col("cell").isNotNull() & F.col("drug").isNotNull() & F.col("auc").isNotNull())
    g = rows.distinct().groupBy("cell", "drug").agg(
        F.count(F.lit(1)).alias("n_reps"), F.count_distinct("source").alias("n_sources"),
        F.avg("auc").alias("mean_auc"), F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"),
        F.stddev_samp("auc").alias("sd_auc"))
    return g.where(F.col("n_reps") >= 2)


def source_agreement(response: DataFrame, cancer_types: DataFrame) -> DataFrame:
    """Per unordered pair of sources: the (cancer type, drug) pairs both
    measured, the mean absolute difference of their mean auc and its Pearson
    correlation.  Sources name cells after themselves, so cells are not shared.

    The self-join is on (cancer type, drug) after reducing to one row per
    source, so each key pairs at most (sources choose 2) rows.
    """
    auc = nan_to_null(F.col("auc"))
    rows = response.where(F.col("cell").isNotNull() & F.col("drug").isNotNull() & auc.isNotNull()).distinct()
    listed = cancer_types.where(F.col("cancer_type").isNotNull()).select("cell", "cancer_type").distinct()
    means = rows.join(listed, "cell").groupBy("source", "cancer_type", "drug").agg(F.avg("auc").alias("m"))
    a = means.select(F.col("source").alias("source_a"), "cancer_type", "drug", F.col("m").alias("ma"))
    b = means.select(F.col("source").alias("source_b"), "cancer_type", "drug", F.col("m").alias("mb"))
    pairs = a.join(b, ["cancer_type", "drug"]).where(F.col("source_a") < F.col("source_b"))
    return pairs.groupBy("source_a", "source_b").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(F.col("ma") - F.col("mb"))).alias("mean_abs_diff"),
        pearson(F.col("ma"), F.col("mb")).alias("corr"))


def feature_missingness(cell_rnaseq: DataFrame, drug_descriptors: DataFrame) -> DataFrame:
    """Per feature column: rows, missing values, unreadable values and the
    missing share.  Expression counts nulls; descriptors count the missing
    tokens and, separately, text that is not a number."""
    genes = gene_columns(cell_rnaseq)
    ge = cell_rnaseq.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("feature"), F.col(f"`{g}`").isNull().alias("_miss")) for g in genes])))
    ge_counts = ge.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("_miss").cast("long")).alias("n_missing"),
        F.lit(0).cast("bigint").alias("n_bad")).select(F.lit("cell_rnaseq").alias("table_name"), "*")
    dd_counts = descriptor_cells(drug_descriptors).groupBy(F.col("descriptor").alias("feature")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("status") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("n_bad")).select(
        F.lit("drug_descriptors").alias("table_name"), "*")
    both = ge_counts.unionByName(dd_counts)
    return both.select("table_name", "feature", "n_rows", "n_missing", "n_bad",
                       (F.col("n_missing") / F.col("n_rows")).alias("share"))


def drug_coverage(response: DataFrame, cancer_types: DataFrame, drug_allow: DataFrame,
                  cohort_drugs: DataFrame) -> DataFrame:
    """Per drug of the response table: rows, distinct cells, distinct cancer
    types of those cells, and whether it is allowed and in the cohort."""
    rows = response.where(F.col("drug").isNotNull())
    per_drug = rows.groupBy("drug").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("cell").alias("n_cells"))
    cell_drug = rows.where(F.col("cell").isNotNull()).select("drug", "cell").distinct()
    types = cancer_types.where(F.col("cancer_type").isNotNull()).select("cell", "cancer_type").distinct()
    n_types = cell_drug.join(types, "cell").select("drug", "cancer_type").distinct().groupBy("drug").agg(
        F.count(F.lit(1)).alias("n_types"))
    allow = drug_allow.select("drug").distinct().withColumn("_a", F.lit(True))
    cohort = cohort_drugs.select("drug").distinct().withColumn("_c", F.lit(True))
    return (per_drug.join(n_types, "drug", "left").join(allow, "drug", "left").join(cohort, "drug", "left")
            .select("drug", "n_rows", "n_cells", F.coalesce("n_types", F.lit(0)).cast("bigint").alias("n_types"),
                    F.coalesce("_a", F.lit(False)).alias("allowed"), F.coalesce("_c", F.lit(False)).alias("in_cohort")))


def response_matrix_density(pairs: DataFrame, cancer_types: DataFrame, top: DataFrame,
                            cohort_drugs: DataFrame) -> DataFrame:
    """Per top type: listed cells, cohort drugs, measured pairs among them
    and the share of the cell-by-drug matrix they fill."""
    listed = cancer_types.join(top.select("cancer_type"), "cancer_type", "left_semi").select(
        "cancer_type", "cell").distinct()
    n_cells = listed.groupBy("cancer_type").agg(F.count(F.lit(1)).alias("n_cells"))
    n_drugs = cohort_drugs.select(F.count(F.lit(1)).alias("n_drugs"))
    measured = pairs.select("cell", "drug").join(cohort_drugs.select("drug"), "drug", "left_semi").join(
        listed, "cell").groupBy("cancer_type").agg(F.count(F.lit(1)).alias("n_pairs"))
    nd = n_drugs.select("n_drugs").scalar()
    out = top.select("cancer_type").join(n_cells, "cancer_type", "left").join(measured, "cancer_type", "left")
    cells = F.coalesce("n_cells", F.lit(0)).cast("bigint")
    filled = F.coalesce("n_pairs", F.lit(0)).cast("bigint")
    return out.select("cancer_type", cells.alias("n_cells"), nd.alias("n_drugs"), filled.alias("n_pairs"),
                      F.when((cells > 0) & (nd > 0), filled / (cells * nd)).alias("density"))


def measure_correlation(response: DataFrame, target: str = "auc") -> DataFrame:
    """Per source and measure other than ``target``: the rows where both are
    present and their Pearson correlation, from one grouped pass."""
    others = [m for m in MEASURES if m != target]
    clean = response.distinct().select("source", nan_to_null(F.col(target)).alias("_t"),
                                       *[nan_to_null(F.col(m)).alias(m) for m in others])
    aggs = []
    for m in others:
        both = F.col("_t").isNotNull() & F.col(m).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n_{m}"), pearson(F.col("_t"), F.col(m)).alias(f"c_{m}")]
    g = clean.groupBy("source").agg(*aggs)
    return g.select("source", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("n"), F.col(f"c_{m}").alias("corr"))
        for m in others])))


def approx_pairs_per_type(response: DataFrame, cancer_types: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (cell, drug) pairs and cells per cancer type from
    HyperLogLog++ sketches (relative standard error ``rsd``).  The sketches
    merge before the shuffle, so no distinct set is ever materialised."""
    rows = response.where(F.col("cell").isNotNull() & F.col("drug").isNotNull()).select("cell", "drug")
    types = cancer_types.where(F.col("cancer_type").isNotNull()).select("cell", "cancer_type")
    return rows.join(types, "cell").groupBy("cancer_type").agg(
        F.approx_count_distinct(F.xxhash64("cell", "drug"), rsd).alias("approx_pairs"),
        F.approx_count_distinct("cell", rsd).alias("approx_cells"))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """Quantiles from mergeable sketches, rank error ``1/accuracy`` of ``n``."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def arrival_delays(response: DataFrame) -> DataFrame:
    """Per source: rows, rows arriving more than 90 days after screening, the
    exact median and 99th percentile of the delay in days, and the maximum."""
    d = response.select("source", days_between(F.col("loaded_at"), F.col("screened_at")).alias("delay"))
    counts = d.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("delay") > LATE_DAYS, 1)).alias("n_late"),
        F.max("delay").alias("max_days"))
    q = exact_quantiles(d, ["source"], "delay", [0.5, 0.99], ["p50_days", "p99_days"]).drop("n")
    return counts.join(q, "source", "left").select("source", "n_rows", "n_late", "p50_days", "p99_days", "max_days")


def response_rules(response: DataFrame) -> DataFrame:
    """Every response row with ``rules``: the names of the input rules it breaks.

    A repeated line breaks ``duplicate_line`` on every copy after the first;
    copies are numbered within the group of identical lines.
    """
    from pyspark.sql import Window

    cols = response.columns
    copy_no = F.row_number().over(Window.partitionBy(*[F.col(c) for c in cols]).orderBy(F.lit(1)))
    cell = F.col("cell")
    any_nan = F.lit(False)
    for m in MEASURES:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(m)), F.lit(False))
    lo, hi = AUC_RANGE
    checks = [
        ("null_cell", cell.isNull()),
        ("null_drug", F.col("drug").isNull()),
        ("null_auc", F.col("auc").isNull()),
        ("cell_blank", cell != F.trim(cell)),
        ("cell_case", F.trim(cell) != F.upper(F.trim(cell))),
        ("auc_range", ~F.isnan("auc") & ((F.col("auc") < lo) | (F.col("auc") > hi))),
        ("nan_measure", any_nan),
        ("duplicate_line", F.col("_copy") > 1),
        ("late", days_between(F.col("loaded_at"), F.col("screened_at")) > LATE_DAYS),
    ]
    numbered = response.withColumn("_copy", copy_no)
    rules = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
                     lambda x: x.isNotNull())
    return numbered.select(*cols, rules.alias("rules"))


def rule_report(checked: DataFrame) -> DataFrame:
    """Rows breaking each rule per source, and their share of the source's rows."""
    per_source = checked.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    broken = checked.select("source", F.explode("rules").alias("rule")).groupBy("source", "rule").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return broken.join(per_source, "source").select(
        "source", "rule", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))
