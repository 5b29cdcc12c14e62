"""Markers of drug sensitivity: how closely the expression of each gene goes
with the response to each drug, over the cells that have both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.functions.numeric import nan_to_null, pearson
from pairlab.operators.features import CELL_KEY, gene_columns


def mean_responses(response: DataFrame, target: str = "auc") -> DataFrame:
    """``cell``, ``drug`` and the mean ``target`` of their distinct lines; lines
    without a key or a value are left out."""
    lines = response.where(F.col("cell").isNotNull() & F.col("drug").isNotNull() & nan_to_null(F.col(target)).isNotNull())
    return lines.distinct().groupBy("cell", "drug").agg(F.avg(target).alias(target))


def gene_drug_associations(response: DataFrame, cell_rnaseq: DataFrame, target: str = "auc") -> DataFrame:
    """``drug``, ``gene``, ``n_cells`` with a response and a value, and their
    Pearson correlation ``corr``.

    Every cell weighs the same, however often it was measured. Genes travel as
    one array per cell and are spread into rows only after the join, where each
    task adds them up before the shuffle.
    """
    genes = gene_columns(cell_rnaseq)
    values = cell_rnaseq.distinct().select(
        F.col(CELL_KEY).alias("cell"), F.array(*[nan_to_null(F.col(f"`{g}`").cast("double")) for g in genes]).alias("values"))
    met = mean_responses(response, target).join(values, "cell").select("drug", target, F.posexplode("values").alias("place", "value"))
    found = met.where(F.col("value").isNotNull()).groupBy("drug", "place").agg(
        F.count(F.lit(1)).alias("n_cells"), pearson(F.col("value"), F.col(target)).alias("corr"))
    names = F.array(*[F.lit(g) for g in genes])
    return found.select("drug", F.element_at(names, F.col("place") + 1).alias("gene"), "n_cells", "corr")
