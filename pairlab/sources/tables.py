"""Read the project's Parquet tables from a folder (one file per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The ten dose-response measures of a fitted curve, in file order.
MEASURES = ["auc", "ic50", "ec50", "ec50se", "r2fit", "einf", "hs", "aac1", "auc1", "dss1"]

# Targets a training table may be built on.
TARGETS = ["auc", "auc1", "ic50"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Inputs:
    """The five inputs of a dataset build."""

    response: DataFrame
    cancer_types: DataFrame
    drug_allow: DataFrame
    cell_rnaseq: DataFrame
    drug_descriptors: DataFrame


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """Read the five build inputs; fails early if one is missing."""
    return Inputs(
        response=read_table(spark, root, "drug_response"),
        cancer_types=read_table(spark, root, "cancer_types"),
        drug_allow=read_table(spark, root, "drug_allow"),
        cell_rnaseq=read_table(spark, root, "cell_rnaseq"),
        drug_descriptors=read_table(spark, root, "drug_descriptors"),
    )
