"""Refresh of the training table as new response lines arrive.

New lines are appended once to the curated response table (see
``jobs.append_new_rows``), the arrival time the table covers is recorded in
a coverage table, and the training table is rebuilt as one lazy plan over
all curated lines.  A rebuild is needed for exact results: new lines can
change the top cancer types, the cohort drugs and which row of a duplicate
class survives, so no per-row patch of the old table is correct in general.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.functions.timeparts import utc_month
from pairlab.plans import build as b
from pairlab.sources.tables import Inputs
from pairlab.streaming.jobs import MONTH, append_new_rows


def refresh_training_table(arrivals: DataFrame, inputs: Inputs, state_dir: str, refresh_id: int,
                           top_n: int = 6, target: str = "auc") -> DataFrame:
    """Take in ``arrivals`` (response lines) and return the training table
    over every line taken in so far.

    ``refresh_id`` names this refresh: re-running it after a stop appends no
    line twice and rewrites the same coverage row.  The curated lines are
    kept below ``state_dir``; ``inputs.response`` is ignored.
    """
    spark = arrivals.sparkSession
    curated = f"{state_dir}/responses"
    rows = arrivals.where(F.col("cell").isNotNull() & F.col("drug").isNotNull()).withColumn(
        MONTH, utc_month(F.col("screened_at")))
    append_new_rows(rows, curated)
    lines = spark.read.parquet(curated).drop(MONTH)
    covered = lines.agg(F.max("loaded_at").alias("covered_until"), F.count(F.lit(1)).alias("n_lines"))
    (covered.withColumn("refresh_id", F.lit(refresh_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("refresh_id").parquet(f"{state_dir}/coverage"))
    return b.build_training_table(replace(inputs, response=lines), top_n, target)
