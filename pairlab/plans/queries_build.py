"""Named queries of the dataset build.  Each takes ``(spark, root)`` where
``root`` is a folder holding the project's tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pairlab.functions.numeric import binarize
from pairlab.operators import cohort as co
from pairlab.operators.sorting import sorted_positions
from pairlab.plans import build as b
from pairlab.session import materialize, new_work_dir
from pairlab.sources.tables import load_inputs, read_table

TOP_N = 6


def distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tested (cell, drug) pairs and their response-row counts."""
    return co.distinct_pairs(read_table(spark, root, "drug_response"))


def pairs_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Typed (cell, drug) rows per cancer type: the measure that ranks types."""
    pairs = co.distinct_pairs(read_table(spark, root, "drug_response"))
    return co.pairs_per_type(read_table(spark, root, "cancer_types"), pairs)


def top_types(spark: SparkSession, root: str) -> DataFrame:
    """The six cancer types with the most typed rows."""
    return b.choose_cohort(load_inputs(spark, root), TOP_N).top


def filter_responses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (cell, drug, auc) responses of the cohort."""
    return b.kept_responses(load_inputs(spark, root), TOP_N, "auc")


def binarize_target(spark: SparkSession, root: str) -> DataFrame:
    """Cohort responses with the 0/1 label beside the continuous auc."""
    kept = b.kept_responses(load_inputs(spark, root), TOP_N, "auc")
    return kept.select("cell", "drug", "auc", binarize(F.col("auc")).alias("response"))


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Cohort responses with expression and zero-filled descriptor arrays."""
    return b.wide_rows(load_inputs(spark, root), TOP_N, "auc")


def dedup_keep_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rows equal in auc and features merged, keeping the smallest (drug, cell)."""
    merged = b.merged_rows(load_inputs(spark, root), TOP_N, "auc")
    return merged.with_features().select("cell", "drug", "auc", "ge", "dd", "n_merged")


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The training table: top six types, target auc, labels kept.  Writes the
    dataset's files and returns the stored table."""
    return b.write_dataset(load_inputs(spark, root), new_work_dir(spark, "dataset"), TOP_N, "auc")


def build_binary_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The training table with the binary response as target."""
    return b.write_dataset(load_inputs(spark, root), new_work_dir(spark, "dataset"), TOP_N, "auc", response_type="bin")


def build_unlabelled_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The training table without cell and drug labels."""
    return b.write_dataset(load_inputs(spark, root), new_work_dir(spark, "dataset"), TOP_N, "auc", labels=False)


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable shuffle and 0..n-1 numbering of the training rows."""
    merged = b.merged_rows(load_inputs(spark, root), TOP_N, "auc")
    return b.numbered_rows(merged, "auc").select("cell", "drug", "auc", "row_id")


def responses_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Final training rows per top cancer type with readable labels."""
    inputs = load_inputs(spark, root)
    c = b.choose_cohort(inputs, TOP_N, store=True)
    return b.responses_per_type(b.merged_rows(inputs, TOP_N, "auc", chosen=c).rows, inputs.cancer_types, c.top, TOP_N)


def response_line_fate(spark: SparkSession, root: str) -> DataFrame:
    """Per source, what became of every response line in the dataset build."""
    return b.line_fates(load_inputs(spark, root), TOP_N, "auc")


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per top type, the size of each build stage."""
    inputs = load_inputs(spark, root)
    c = b.choose_cohort(inputs, TOP_N, store=True)
    listed = (inputs.cancer_types.join(F.broadcast(c.top.select("cancer_type")), "cancer_type", "left_semi")
              .select("cancer_type", "cell").distinct())
    tested = c.pairs.select("cell").distinct()
    cells = listed.join(tested.withColumn("_t", F.lit(1)), "cell", "left").groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("_t").alias("n_tested"))
    drugs = (c.pairs.join(listed, "cell").select("cancer_type", "drug").distinct()
             .join(inputs.drug_allow.select("drug"), "drug", "left_semi")
             .groupBy("cancer_type").agg(F.count(F.lit(1)).alias("n_drugs")))
    kept = co.filter_responses(inputs.response, c.cells, c.drugs, "auc")
    has_expr = inputs.cell_rnaseq.select(F.col("sample").alias("cell")).distinct().withColumn("_e", F.lit(1))
    kept_counts = kept.join(has_expr, "cell", "left").join(listed, "cell").groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("n_kept"), F.count(F.when(F.col("_e").isNull(), 1)).alias("n_no_expression"))
    final = b.merged_rows(inputs, TOP_N, "auc", chosen=c).rows
    final_counts = final.select("cell").join(listed, "cell").groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("n_final"))
    out = c.top.select("cancer_type")
    for part in (cells, drugs, kept_counts, final_counts):
        out = out.join(part, "cancer_type", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "cancer_type",
        *[F.coalesce(F.col(x), z).alias(x) for x in
          ("n_cells", "n_tested", "n_drugs", "n_kept", "n_final", "n_no_expression")],
    )


def encode_groups(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes 0..g-1 for the training table's cells in byte order."""
    cells = b.merged_rows(load_inputs(spark, root), TOP_N, "auc").rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n_rows"))
    coded = sorted_positions(cells, [F.col("cell")], out="code")
    return coded.select("cell", F.col("code").cast("int").alias("code"), "n_rows")
