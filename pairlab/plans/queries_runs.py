"""Named queries over training runs: their arguments, per-epoch histories and
predictions.  Each takes ``(spark, root)`` where ``root`` is a folder holding
the project's tables, and returns a DataFrame."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlab.functions.schedules import cyclical_rate, cyclical_rate_custom
from pairlab.session import new_work_dir
from pairlab.sources.tables import read_table

VAL_METRICS = ["val_loss", "val_mean_absolute_error"]
BATCHES_PER_EPOCH = 2500
CONFIG = ["data_src", "target_name", "opt", "clr_mode"]


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs")


def cyclical_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged rate of cyclical-rate runs against the rate the schedule gives."""
    runs = _runs(spark, root).where(F.col("clr_mode").isNotNull()).select("run_id", "clr_mode")
    logs = read_table(spark, root, "run_epochs").where(F.col("log_file") == "krs_history.csv").select(
        "run_id", "fold", "epoch", "lr").distinct()
    i = F.col("epoch").cast("double") * F.lit(float(BATCHES_PER_EPOCH))
    expected = cyclical_rate(i, F.col("clr_mode"))
    return logs.join(runs, "run_id").select(
        "run_id", "fold", "epoch", "clr_mode", "lr", expected.alias("expected")).withColumn(
        "rel_diff", F.abs(F.col("lr") - F.col("expected")) / F.col("expected"))


SCORE_KEYS = ["n", "r2", "mae", "median_ae", "mse"]


LEADERBOARD = ["data_src", "target_name", "model_name", "opt", "clr_mode", "scaler"]
