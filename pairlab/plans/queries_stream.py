"""Named streaming queries.  Each reads its table below ``root`` as a
stream, runs the job over everything available with its own checkpoint in
a new work folder, and returns the job's result table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.session import new_work_dir
from pairlab.sources.tables import read_table
from pairlab.streaming import jobs

RESPONSE_COLUMNS = ["source", "cell", "drug", "study", "auc", "ic50", "ec50", "ec50se", "r2fit", "einf", "hs",
                    "aac1", "auc1", "dss1", "screened_at", "loaded_at"]


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return jobs.stream_table(spark, root, name, schema)


def ingest_response_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clean response lines appended once to the curated table."""
    work = new_work_dir(spark, "ingest")
    jobs.ingest_responses(_stream(spark, root, "drug_response"), f"{work}/curated", f"{work}/quarantine",
                          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/curated").select(*RESPONSE_COLUMNS)


def upsert_response_facts(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every measurement, merged from the stream."""
    work = new_work_dir(spark, "upsert")
    jobs.upsert_responses(_stream(spark, root, "drug_response"), f"{work}/versions", f"{work}/facts",
                          f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/facts").select(
        "source", "cell", "drug", "screened_at", "study", "auc", "ic50", "loaded_at", "n_versions")


def stream_pairs_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Typed (cell, drug) rows per cancer type, kept current from the stream."""
    work = new_work_dir(spark, "pairs-per-type")
    jobs.run_complete(jobs.tested_drugs_per_cell(_stream(spark, root, "drug_response")), f"{work}/cells",
                      f"{work}/checkpoint")
    return jobs.pairs_per_type_from_cells(spark.read.parquet(f"{work}/cells"), read_table(spark, root, "cancer_types"))


def stream_best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Best validation loss and its epoch per run and fold, from streaming logs."""
    work = new_work_dir(spark, "best-epoch")
    jobs.run_complete(jobs.running_best_epoch(_stream(spark, root, "run_epochs")), f"{work}/best",
                      f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/best").where(F.col("best_value").isNotNull())


def stream_monthly_screens(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and mean auc per source and screening month."""
    work = new_work_dir(spark, "monthly")
    jobs.run_complete(jobs.monthly_screens(_stream(spark, root, "drug_response")), f"{work}/months",
                      f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/months")


def stream_run_scores(spark: SparkSession, root: str) -> DataFrame:
    """Running n, mae and mse per regression run, fold and split."""
    work = new_work_dir(spark, "run-scores")
    jobs.run_complete(jobs.running_scores(_stream(spark, root, "run_predictions"), read_table(spark, root, "runs")),
                      f"{work}/scores", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/scores")
