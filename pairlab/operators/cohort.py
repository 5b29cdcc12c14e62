"""Choosing the training cohort: the most-tested cancer types, their cells,
and the allowed drugs tested on them.

Keys compare exactly (case and blanks count) and a null key matches nothing.
All steps are joins and aggregates; the only broadcast is the list of top
types, whose size is bounded by the ``n`` parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_responses(response: DataFrame) -> DataFrame:
    """Response rows whose cell and drug are both present."""
    return response.where(F.col("cell").isNotNull() & F.col("drug").isNotNull())


def distinct_pairs(response: DataFrame) -> DataFrame:
    """Distinct tested ``(cell, drug)`` pairs with their row counts.

    Columns: cell, drug, n_rows.  Repeated lines count in ``n_rows``; the
    aggregate combines map-side, so a hot pair costs one row per task.
    """
    return valid_responses(response).groupBy("cell", "drug").agg(F.count(F.lit(1)).alias("n_rows"))


def tested_drugs_per_cell(pairs: DataFrame) -> DataFrame:
    """Number of distinct drugs tested on each cell (one row per tested cell)."""
    return pairs.groupBy("cell").agg(F.count(F.lit(1)).alias("n_drugs"))


def pairs_per_type(cancer_types: DataFrame, pairs: DataFrame) -> DataFrame:
    """Typed-row counts per non-null cancer type.

    Equals counting, per type, the rows of the type map left-joined to the
    tested pairs, but joins the small map to per-cell pair counts instead, so
    the fact-sized join never happens.  An untested cell counts 1, a cell
    listed twice counts twice.  Columns: cancer_type, n_pairs, n_cells,
    n_untested.
    """
    per_cell = tested_drugs_per_cell(pairs)
    listed = cancer_types.where(F.col("cancer_type").isNotNull()).select("cell", "cancer_type")
    per_listing = (
        listed.join(per_cell, "cell", "left")
        .groupBy("cancer_type", "cell")
        .agg(
            F.sum(F.coalesce(F.col("n_drugs"), F.lit(1))).alias("rows"),
            F.max(F.col("n_drugs").isNull().cast("int")).alias("untested"),
        )
    )
    return per_listing.groupBy("cancer_type").agg(
        F.sum("rows").cast("bigint").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("untested").cast("bigint").alias("n_untested"),
    )


def top_types(type_counts: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` types with the most typed rows, ties by name (byte order).

    Columns: rank (1 for the largest), cancer_type, n_pairs.  Fewer rows if
    fewer types exist.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    top = type_counts.orderBy(F.desc("n_pairs"), F.asc("cancer_type")).limit(n)
    order = Window.orderBy(F.desc("n_pairs"), F.asc("cancer_type"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "cancer_type", "n_pairs"
    )


def cohort_cells(cancer_types: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct cells listed under a top type, untested ones included."""
    return (
        cancer_types.join(F.broadcast(top.select("cancer_type")), "cancer_type", "left_semi")
        .select("cell")
        .distinct()
    )


def cohort_drugs(pairs: DataFrame, cells: DataFrame, drug_allow: DataFrame) -> DataFrame:
    """Distinct drugs tested on cohort cells that are on the allow-list."""
    return (
        pairs.join(cells, "cell", "left_semi")
        .select("drug")
        .distinct()
        .join(drug_allow.select("drug"), "drug", "left_semi")
    )


def filter_responses(response: DataFrame, cells: DataFrame, drugs: DataFrame,
                     target: str = "auc") -> DataFrame:
    """Distinct ``(cell, drug, target)`` of responses in both cohorts.

    Differing replicates are kept, not averaged; a null target is one more
    distinct value.
    """
    return (
        valid_responses(response)
        .join(cells, "cell", "left_semi")
        .join(drugs, "drug", "left_semi")
        .select("cell", "drug", target)
        .distinct()
    )
