"""Cell and drug feature vectors, and their attachment to response facts.

Wide feature tables are packed into one ``array<double>`` per side right
after the scan, so plans stay narrow in column count (whole-stage code
generation stops above ``spark.sql.codegen.maxFields``) and names travel as
a separate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.functions.numeric import number_status, parse_number

CELL_KEY = "sample"
DRUG_KEY = "drug"
CELL_PREFIX = "GE_"


def _q(name: str):
    return F.col(f"`{name}`")


def gene_columns(cell_rnaseq: DataFrame) -> list[str]:
    """Gene columns of the expression table, in file order."""
    return [c for c in cell_rnaseq.columns if c != CELL_KEY]


def descriptor_columns(drug_descriptors: DataFrame) -> list[str]:
    """Descriptor columns of the descriptor table, in file order."""
    return [c for c in drug_descriptors.columns if c != DRUG_KEY]


def feature_names(cell_rnaseq: DataFrame, drug_descriptors: DataFrame) -> list[str]:
    """Model-input names: ``GE_`` plus each gene, then each descriptor."""
    return [CELL_PREFIX + g for g in gene_columns(cell_rnaseq)] + descriptor_columns(drug_descriptors)


def cell_vectors(cell_rnaseq: DataFrame) -> DataFrame:
    """One row per cell and expression vector: cell, ge, copies.

    Stored copies of a sample are identical, so they collapse into one row
    whose ``copies`` says how many rows a join would have produced.
    """
    genes = gene_columns(cell_rnaseq)
    return (
        cell_rnaseq.select(F.col(CELL_KEY).alias("cell"), F.array(*[_q(g) for g in genes]).alias("ge"))
        .groupBy("cell", "ge")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def descriptor_array(drug_descriptors: DataFrame, fill_missing: float | None = 0.0) -> DataFrame:
    """Descriptors parsed from text into one array per row: drug, dd.

    Missing tokens and unreadable text become null, then ``fill_missing``
    (0 by default, as the build fills descriptors before joining).
    """
    cols = descriptor_columns(drug_descriptors)
    fill = F.lit(None if fill_missing is None else float(fill_missing)).cast("double")
    # One expression for all columns keeps the plan small.
    parsed = F.transform(F.array(*[_q(c).cast("string") for c in cols]), lambda text: F.coalesce(parse_number(text), fill))
    return drug_descriptors.select(F.col(DRUG_KEY).alias("drug"), parsed.alias("dd"))


def drug_vectors(drug_descriptors: DataFrame) -> DataFrame:
    """One row per drug and zero-filled descriptor vector: drug, dd, copies."""
    return descriptor_array(drug_descriptors).groupBy("drug", "dd").agg(F.count(F.lit(1)).alias("copies"))


def descriptor_cells(drug_descriptors: DataFrame) -> DataFrame:
    """Descriptors in long form with a parse status.

    Columns: drug, descriptor, raw, value, status (``ok``, ``missing`` or
    ``bad``).  One row per input row and descriptor column.
    """
    cols = descriptor_columns(drug_descriptors)
    long = drug_descriptors.select(
        F.col(DRUG_KEY).alias("drug"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("descriptor"), _q(c).cast("string").alias("raw")) for c in cols
        ])),
    )
    return long.select(
        "drug", "descriptor", "raw",
        parse_number(F.col("raw")).alias("value"),
        number_status(F.col("raw")).alias("status"),
    )


def attach_features(facts: DataFrame, cells: DataFrame, drugs: DataFrame,
                    expand_copies: bool = True) -> DataFrame:
    """Left-join cell vectors on ``cell`` and drug vectors on ``drug``.

    No match gives a null array (descriptors of an unknown drug are null, not
    zero).  With ``expand_copies`` each stored copy of a feature row yields
    its own output row, as a plain join would; otherwise the multiplicity is
    kept in a ``copies`` column.
    """
    joined = (
        facts.join(cells.withColumnRenamed("copies", "_cc"), "cell", "left")
        .join(drugs.withColumnRenamed("copies", "_dc"), "drug", "left")
        .withColumn("copies", F.coalesce(F.col("_cc"), F.lit(1)) * F.coalesce(F.col("_dc"), F.lit(1)))
        .drop("_cc", "_dc")
    )
    if not expand_copies:
        return joined
    return joined.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop(
        "_rep", "copies"
    )


def vector_classes(vectors: DataFrame, key: str, array: str) -> DataFrame:
    """``vectors`` with a short name for each distinct vector.

    ``place`` is the vector's position among those stored for its key, and
    ``class`` the smallest (key, place) of all equal vectors, so rows can be
    compared and grouped without carrying the arrays.  Null equals null
    inside a vector.
    """
    placed = vectors.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(array)))
    classes = placed.groupBy(array).agg(F.min(F.struct(key, "place")).alias("class"))
    return placed.join(classes, array)


def merge_equal_rows(facts: DataFrame, target: str, cells: DataFrame, drugs: DataFrame) -> DataFrame:
    """Merge rows equal in target and every feature; keep the smallest (drug, cell).

    ``cells`` and ``drugs`` come from :func:`vector_classes`; a fact without
    a vector is in the class of missing ones.  Columns: cell, drug, target,
    place (of the drug's vector), cell_class, drug_class and n_merged, the
    joined rows merged into one.  Partial aggregation combines a hot class
    map-side.
    """
    joined = facts.join(cells.select("cell", F.col("copies").alias("_cc"), F.col("class").alias("cell_class")), "cell", "left").join(
        drugs.select("drug", "place", F.col("copies").alias("_dc"), F.col("class").alias("drug_class")), "drug", "left")
    copies = F.coalesce("_cc", F.lit(1)) * F.coalesce("_dc", F.lit(1))
    merged = joined.groupBy(target, "cell_class", "drug_class").agg(
        F.min(F.struct("drug", "cell", "place")).alias("_keep"), F.sum(copies).cast("bigint").alias("n_merged"))
    return merged.select("_keep.cell", "_keep.drug", target, "_keep.place", "cell_class", "drug_class", "n_merged")


def attach_class_vectors(rows: DataFrame, cells: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add the vectors ``ge`` and ``dd`` that ``cell_class`` and ``drug_class`` name."""
    for vectors, key, array in ((cells, "cell", "ge"), (drugs, "drug", "dd")):
        first = vectors.where(F.struct(key, "place") == F.col("class")).select(F.col("class").alias(f"{key}_class"), array)
        rows = rows.join(first, f"{key}_class", "left")
    return rows
