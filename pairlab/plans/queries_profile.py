"""Named queries that profile and clean the raw inputs, export the training
table as text, and fit and apply the feature scalers.  Each takes
``(spark, root)`` where ``root`` is a folder holding the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.functions.numeric import format_g
from pairlab.operators import associations, keys
from pairlab.operators import cohort as co
from pairlab.operators import profiling as pr
from pairlab.operators import splits as sp
from pairlab.operators.features import descriptor_array, descriptor_cells, descriptor_columns, feature_names, gene_columns
from pairlab.plans import build as b
from pairlab.session import materialize, new_work_dir
from pairlab.sources.tables import load_inputs, read_table

TOP_N = 6
FOLDS = 5


def replicate_variability(spark: SparkSession, root: str) -> DataFrame:
    """Spread of auc over repeated measurements of each tested pair."""
    return pr.replicate_variability(read_table(spark, root, "drug_response"))


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of auc between every two screening sources on the cancer types and drugs both measured."""
    return pr.source_agreement(read_table(spark, root, "drug_response"), read_table(spark, root, "cancer_types"))


def feature_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unreadable values per expression and descriptor column."""
    return pr.feature_missingness(read_table(spark, root, "cell_rnaseq"), read_table(spark, root, "drug_descriptors"))


def drug_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cells and cancer types each drug was tested on, and whether it is trained on."""
    inputs = load_inputs(spark, root)
    cohort = b.choose_cohort(inputs, TOP_N)
    return pr.drug_coverage(inputs.response, inputs.cancer_types, inputs.drug_allow, cohort.drugs)


def response_matrix_density(spark: SparkSession, root: str) -> DataFrame:
    """How densely each top type's cell-by-drug matrix is measured."""
    inputs = load_inputs(spark, root)
    c = b.choose_cohort(inputs, TOP_N)
    return pr.response_matrix_density(c.pairs, inputs.cancer_types, c.top, c.drugs)


def measure_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of auc with each other measure, per source."""
    return pr.measure_correlation(read_table(spark, root, "drug_response"))


def gene_drug_associations(spark: SparkSession, root: str) -> DataFrame:
    """How closely each gene's expression goes with the response to each drug."""
    return associations.gene_drug_associations(read_table(spark, root, "drug_response"), read_table(spark, root, "cell_rnaseq"))


def repair_response_keys(spark: SparkSession, root: str) -> DataFrame:
    """Response keys that differ from a known one only in case or outer blanks.
    All response lines are written with the known spelling."""
    inputs = load_inputs(spark, root)
    repairs = materialize(keys.key_repairs(inputs), "key-repairs")
    out = new_work_dir(spark, "repaired-response")
    keys.repair_lines(inputs.response, repairs).write.mode("errorifexists").parquet(f"{out}/drug_response")
    return repairs


def approx_pairs_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct tested pairs and cells per cancer type."""
    return pr.approx_pairs_per_type(read_table(spark, root, "drug_response"), read_table(spark, root, "cancer_types"))


def approx_auc_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based auc quartiles per drug."""
    rows = read_table(spark, root, "drug_response").where(F.col("drug").isNotNull())
    return pr.approx_quantiles(rows, ["drug"], "auc", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def late_arrivals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay after screening per source: late rows and exact quantiles."""
    return pr.arrival_delays(read_table(spark, root, "drug_response"))


def validate_response_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaks per source and rule; breaking rows are written to a
    quarantine table with the names of the rules they break."""
    checked = pr.response_rules(read_table(spark, root, "drug_response")).cache()
    out = new_work_dir(spark, "quarantine")
    checked.where(F.size("rules") > 0).write.mode("errorifexists").parquet(f"{out}/response_rows")
    report = pr.rule_report(checked)
    report.write.mode("errorifexists").parquet(f"{out}/report")
    checked.unpersist()
    return spark.read.parquet(f"{out}/report")


def clean_drug_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors in long form as doubles with a parse status.  Values that
    do not parse are written to a quarantine table with their raw text, and
    the clean wide table keyed by drug is written beside it."""
    raw = read_table(spark, root, "drug_descriptors")
    cells = descriptor_cells(raw)
    out = new_work_dir(spark, "descriptors")
    cells.where(F.col("status") == "bad").select("drug", "descriptor", "raw").write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    names = descriptor_columns(raw)
    wide = descriptor_array(raw, fill_missing=None).select(
        "drug", *[F.col("dd")[i].alias(n) for i, n in enumerate(names)])
    wide.write.mode("errorifexists").parquet(f"{out}/clean")
    return cells.select("drug", "descriptor", "value", "status")


def export_training_text(spark: SparkSession, root: str) -> DataFrame:
    """The training table as tab-separated text: a header line, then one line
    per row with doubles as ``%g``.  Written as a text folder in row order
    (header first) and as a Parquet copy; returns each row's line."""
    inputs = load_inputs(spark, root)
    table = b.build_training_table(inputs, TOP_N, "auc")
    genes = gene_columns(inputs.cell_rnaseq)
    descs = descriptor_columns(inputs.drug_descriptors)
    header = "\t".join(["cell", "drug", "auc"] + feature_names(inputs.cell_rnaseq, inputs.drug_descriptors))

    def field(c):
        return F.coalesce(c, F.lit(""))

    def fields(a: str, size: int):
        padded = F.coalesce(F.col(a), F.array_repeat(F.lit(None).cast("double"), size))
        return F.array_join(F.transform(padded, lambda v: format_g(v)), "\t", "")

    values = [field(F.col("cell")), field(F.col("drug")), field(format_g(F.col("auc"))),
              fields("ge", len(genes)), fields("dd", len(descs))]
    out = new_work_dir(spark, "export")
    table.write.mode("errorifexists").parquet(f"{out}/parquet")
    # The text is read to sort it, to write it and by the caller: it is put together once, from the stored table.
    lines = materialize(spark.read.parquet(f"{out}/parquet").select("row_id", F.concat_ws("\t", *values).alias("line")), "export-lines")
    head = spark.createDataFrame([(-1, header)], "row_id long, line string")
    head.unionByName(lines).orderBy("row_id").select("line").write.mode("errorifexists").text(f"{out}/text")
    return lines


def _multiset_gap(name: str, table: DataFrame, back: DataFrame) -> DataFrame:
    """One row: rows of ``table``, rows read back, and rows (counted with
    repeats) found on one side only.  Both sides are tagged and grouped by
    every column in one shuffle; missing values group together."""
    cols = [F.col(f"`{c}`") for c in table.columns]
    tagged = table.select(*cols, F.lit(1).alias("_side")).unionByName(
        back.select(*cols, F.lit(-1).alias("_side")))
    gap = tagged.groupBy(*cols).agg(F.sum("_side").alias("_d"), F.sum(F.when(F.col("_side") > 0, 1).otherwise(0))
                                    .alias("_a"), F.sum(F.when(F.col("_side") < 0, 1).otherwise(0)).alias("_b"))
    return gap.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("n_read"),
        F.coalesce(F.sum(F.greatest("_d", F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_table"),
        F.coalesce(F.sum(F.greatest(-F.col("_d"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_text"))
