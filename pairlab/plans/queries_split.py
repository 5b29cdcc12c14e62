"""Named queries of the split job: hold-outs, folds, the multi-scheme split
plan and the reports on it.  Each takes ``(spark, root)`` where ``root`` is a
folder holding the project's tables, and returns a DataFrame.

Every split works on ``row_id`` of the training table, so its rows are merged
and numbered once per query, without their features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.operators import splits as sp
from pairlab.plans import build as b
from pairlab.session import materialize, new_work_dir
from pairlab.sources.tables import load_inputs

TOP_N = 6
K = 5
SEED = 0


def _table(spark: SparkSession, root: str, response_type: str = "reg") -> DataFrame:
    """The training rows without features, stored once: every split counts and ranks them more than once."""
    target = b.target_column("auc", response_type)
    merged = b.merged_rows(load_inputs(spark, root), TOP_N, "auc", response_type)
    return materialize(b.numbered_rows(merged, target).select("row_id", "cell", "drug", target), "training-rows")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """A random 20% of the training rows held out as the test set."""
    return sp.holdout_split(_table(spark, root).select("row_id"), 0.2, SEED)


def train_val_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows split 80/10/10 into tr, vl and te."""
    return sp.train_val_test_split(_table(spark, root).select("row_id"), 0.1, 0.1, SEED)


def kfold_split(spark: SparkSession, root: str) -> DataFrame:
    """Five consecutive folds in row_id order."""
    return sp.numbered_folds(_table(spark, root).select("row_id"), K)


def group_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """A random 20% of the cell lines held out whole."""
    return sp.group_holdout_split(_table(spark, root).select("row_id", "cell"), "cell", 0.2, SEED)


def group_kfold_split(spark: SparkSession, root: str) -> DataFrame:
    """Cell lines assigned whole to five folds, largest first into the lightest."""
    return sp.group_kfold_split(_table(spark, root).select("cell"), "cell", K)


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """A 20% hold-out of the binary training table keeping class shares."""
    table = _table(spark, root, "bin").select("row_id", "response")
    return sp.stratified_holdout_split(table, "response", 0.2, SEED)


def stratified_kfold_split(spark: SparkSession, root: str) -> DataFrame:
    """Five folds of the binary training table, each class spread evenly."""
    table = _table(spark, root, "bin").select("row_id", "response")
    return sp.stratified_kfold_split(table, "response", K, SEED)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of all rows per scheme, fold and role of the split plan."""
    table = _table(spark, root).select("row_id")
    plan = sp.split_plan(table, seed=SEED)
    return sp.split_summary(plan, sp.row_count(table))


def groups_per_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct cell lines on each side of each group fold."""
    groups = sp.group_kfold_split(_table(spark, root).select("cell"), "cell", K)
    return sp.groups_per_split(groups, K, "cell")


def group_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Cell lines on both sides of five consecutive folds taken in
    (drug, cell, auc) order, with the first three names per fold."""
    table = _table(spark, root).select("row_id", "cell", "drug", "auc")
    order = [F.col("drug"), F.col("cell"), F.col("auc").asc_nulls_first(), F.col("row_id")]
    folds = sp.consecutive_folds(table, order, K)
    return sp.group_leakage(folds.select("cell", "fold"), K, "cell")


def take_split(spark: SparkSession, root: str) -> DataFrame:
    """Features and target of fold 0's validation rows and of its training
    rows (all other folds), tagged by role.  The table is stored in order of
    ``row_id``, so each side reads only the files that hold its rows."""
    path = f"{new_work_dir(spark, 'training-table')}/rows"
    table = b.build_training_table(load_inputs(spark, root), TOP_N, "auc").select("row_id", "auc", "ge", "dd")
    table.repartitionByRange("row_id").sortWithinPartitions("row_id").write.parquet(path)
    return sp.take_split(spark.read.parquet(path), K, 0)
