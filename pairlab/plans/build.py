"""The dataset build: from raw responses, the type map, the drug allow-list,
expression and descriptors to a de-duplicated, shuffled, numbered training
table, plus the files the build writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.functions.labels import thousands_label, type_label
from pairlab.functions.numeric import binarize
from pairlab.operators import cohort as co
from pairlab.operators import features as fe
from pairlab.operators.ranking import number_rows, value_code
from pairlab.session import materialize
from pairlab.sources.tables import TARGETS, Inputs
from pairlab.sources.text import write_key_lists

RESPONSE_TYPES = ("reg", "bin")


@dataclass(frozen=True)
class Cohort:
    pairs: DataFrame
    type_counts: DataFrame
    top: DataFrame
    cells: DataFrame
    drugs: DataFrame


def choose_cohort(inputs: Inputs, top_n: int = 6, store: bool = False) -> Cohort:
    """Rank cancer types, then take the cells of the top ``top_n`` types and
    the allowed drugs tested on them.

    With ``store`` the distinct pairs and the chosen keys are written to the
    work folder, so that whatever uses the cohort several times reads the
    responses once.
    """
    keep = materialize if store else lambda frame, purpose: frame
    pairs = keep(co.distinct_pairs(inputs.response), "tested-pairs")
    counts = co.pairs_per_type(inputs.cancer_types, pairs)
    top = keep(co.top_types(counts, top_n), "top-types")
    cells = keep(co.cohort_cells(inputs.cancer_types, top), "cohort-cells")
    drugs = keep(co.cohort_drugs(pairs, cells, inputs.drug_allow), "cohort-drugs")
    return Cohort(pairs, counts, top, cells, drugs)


def check_options(top_n: int, target: str, response_type: str) -> None:
    if top_n <= 0:
        raise ValueError("top_n must be positive")
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}")
    if response_type not in RESPONSE_TYPES:
        raise ValueError(f"response_type must be one of {RESPONSE_TYPES}")


def kept_responses(inputs: Inputs, top_n: int = 6, target: str = "auc") -> DataFrame:
    """Distinct (cell, drug, target) of responses in the cohort."""
    c = choose_cohort(inputs, top_n)
    return co.filter_responses(inputs.response, c.cells, c.drugs, target)


def wide_rows(inputs: Inputs, top_n: int = 6, target: str = "auc") -> DataFrame:
    """Cohort responses joined to expression and zero-filled descriptors, one
    row for each stored copy of a feature row.  Columns: cell, drug, target, ge, dd."""
    check_options(top_n, target, "reg")
    wide = fe.attach_features(kept_responses(inputs, top_n, target), fe.cell_vectors(inputs.cell_rnaseq),
                              fe.drug_vectors(inputs.drug_descriptors))
    return wide.select("cell", "drug", target, "ge", "dd")


@dataclass(frozen=True)
class Merged:
    """Merged training rows without their features, and the vectors their classes name."""

    rows: DataFrame
    cells: DataFrame
    drugs: DataFrame

    def with_features(self, rows: DataFrame | None = None) -> DataFrame:
        return fe.attach_class_vectors(self.rows if rows is None else rows, self.cells, self.drugs)


def merged_rows(inputs: Inputs, top_n: int = 6, target: str = "auc", response_type: str = "reg",
                chosen: Cohort | None = None) -> Merged:
    """One narrow row per class of cohort responses equal in target and
    features.  Only the cohort's feature rows are read into vectors.
    ``chosen`` is the cohort if it is already known."""
    check_options(top_n, target, response_type)
    c = chosen or choose_cohort(inputs, top_n, store=True)
    kept = co.filter_responses(inputs.response, c.cells, c.drugs, target)
    if response_type == "bin":
        kept = kept.select("cell", "drug", binarize(F.col(target)).alias("response"))
    samples = inputs.cell_rnaseq.join(c.cells.select(F.col("cell").alias("sample")), "sample", "left_semi")
    compounds = inputs.drug_descriptors.join(c.drugs, "drug", "left_semi")
    # Stored, as rows are first merged by their classes and get their vectors later.
    cells = materialize(fe.vector_classes(fe.cell_vectors(samples), "cell", "ge"), "cell-vectors")
    drugs = materialize(fe.vector_classes(fe.drug_vectors(compounds), "drug", "dd"), "drug-vectors")
    return Merged(fe.merge_equal_rows(kept, target_column(target, response_type), cells, drugs), cells, drugs)


def target_column(target: str, response_type: str) -> str:
    return "response" if response_type == "bin" else target


def numbered_rows(merged: Merged, target_col: str, seed: int = 0) -> DataFrame:
    """The merged rows numbered 0..n-1 (``row_id``) in a seeded random order."""
    parts = [F.col("cell"), F.col("drug"), value_code(F.col(target_col).cast("double"))]
    ties = [F.col("cell"), F.col("drug"), F.col(target_col).asc_nulls_first(), F.col("place").asc_nulls_first()]
    return number_rows(merged.rows, parts, ties, seed=seed, salt="rows")


def build_training_table(inputs: Inputs, top_n: int = 6, target: str = "auc", response_type: str = "reg",
                         labels: bool = True, seed: int = 0, chosen: Cohort | None = None) -> DataFrame:
    """The training table: one row per class of rows equal in target and
    features, labelled by its smallest (drug, cell), numbered 0..n-1 in a
    seeded random order.  Rows are merged and numbered while narrow; features
    are attached last.

    Columns: cell, drug, target (``response`` for ``bin``), ge, dd, row_id;
    without ``labels``: target, ge, dd, row_id.
    """
    tcol = target_column(target, response_type)
    merged = merged_rows(inputs, top_n, target, response_type, chosen)
    table = merged.with_features(numbered_rows(merged, tcol, seed))
    return table.select(*(["cell", "drug"] if labels else []), tcol, "ge", "dd", "row_id")


def write_dataset(inputs: Inputs, out: str, top_n: int = 6, target: str = "auc", response_type: str = "reg",
                  labels: bool = True) -> DataFrame:
    """Build the training table, write the files of a dataset below ``out``
    and return the stored table.

    ``training`` holds the table.  With labels, ``features`` and ``meta``
    hold its two sides sharing ``row_id``, ``cells`` and ``drugs`` the
    cohort's keys as text, one per line, and ``rows_per_type`` the report of
    training rows per cancer type.
    """
    spark = inputs.response.sparkSession
    check_options(top_n, target, response_type)
    c = choose_cohort(inputs, top_n, store=True)
    build_training_table(inputs, top_n, target, response_type, labels, chosen=c).write.parquet(f"{out}/training")
    table = spark.read.parquet(f"{out}/training")
    if labels:
        features, meta = split_features_meta(table, target_column(target, response_type))
        features.write.parquet(f"{out}/features")
        meta.write.parquet(f"{out}/meta")
        write_key_lists(c.cells, c.drugs, out)
        responses_per_type(table, inputs.cancer_types, c.top, top_n).write.parquet(f"{out}/rows_per_type")
    return table


def line_fates(inputs: Inputs, top_n: int = 6, target: str = "auc") -> DataFrame:
    """Per source, how many response lines were trained on, merged into an
    equal row, or dropped, and for which reason (the first that applies).

    Columns: source, fate (``null_key``, ``untyped``, ``other_type``,
    ``not_allowed``, ``merged`` or ``trained``), n_rows, share of the source's lines.
    """
    chosen = choose_cohort(inputs, top_n, store=True)
    top = chosen.top.select("cancer_type", F.lit(True).alias("_top"))
    typed = inputs.cancer_types.where(F.col("cancer_type").isNotNull()).join(F.broadcast(top), "cancer_type", "left").groupBy(
        "cell").agg(F.max(F.coalesce("_top", F.lit(False))).alias("in_top"))
    allowed = inputs.drug_allow.select("drug", F.lit(True).alias("allowed")).distinct()
    trained = merged_rows(inputs, top_n, target, chosen=chosen).rows.select(
        F.col("cell").alias("_cell"), F.col("drug").alias("_drug"), F.col(target).alias("_target"), F.lit(True).alias("trained")).distinct()
    # Equal lines share their fate, so they are counted before the joins.
    lines = inputs.response.groupBy("source", "cell", "drug", target).agg(F.count(F.lit(1)).alias("n"))
    same = (F.col("cell") == F.col("_cell")) & (F.col("drug") == F.col("_drug")) & F.col(target).eqNullSafe(F.col("_target"))
    fate = (F.when(F.col("cell").isNull() | F.col("drug").isNull(), "null_key").when(F.col("in_top").isNull(), "untyped")
            .when(~F.col("in_top"), "other_type").when(F.col("allowed").isNull(), "not_allowed")
            .when(F.col("trained").isNull(), "merged").otherwise("trained"))
    counts = (lines.join(typed, "cell", "left").join(allowed, "drug", "left").join(trained, same, "left")
              .groupBy("source", fate.alias("fate")).agg(F.sum("n").alias("n_rows")))
    return counts.select("source", "fate", "n_rows", (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))).alias("share"))


def responses_per_type(dataset: DataFrame, cancer_types: DataFrame, top: DataFrame, top_n: int) -> DataFrame:
    """Final training rows per top cancer type, largest first.

    Each training row counts once per listing of its cell under a top type.
    Columns: rank, cancer_type, label, n_responses, count_label.
    """
    listings = cancer_types.join(F.broadcast(top.select("cancer_type")), "cancer_type", "left_semi")
    counts = dataset.select("cell").join(listings.select("cell", "cancer_type"), "cell").groupBy(
        "cancer_type").agg(F.count(F.lit(1)).alias("n_responses"))
    ranked = co.top_types(counts.withColumnRenamed("n_responses", "n_pairs"), top_n)
    return ranked.select(
        "rank", "cancer_type", type_label(F.col("cancer_type")).alias("label"),
        F.col("n_pairs").alias("n_responses"), thousands_label(F.col("n_pairs")).alias("count_label"),
    )


def split_features_meta(dataset: DataFrame, target: str = "auc") -> tuple[DataFrame, DataFrame]:
    """Feature matrix (row_id, ge, dd) and meta (row_id, target, cell, drug)."""
    return dataset.select("row_id", "ge", "dd"), dataset.select("row_id", target, "cell", "drug")
