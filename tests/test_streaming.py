"""Streaming queries against the whole-table result in reference SQL, and
restarts over files written here in several arrivals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pairlab.plans import queries_stream as q
from pairlab.plans import reference_sql_stream as sql
from pairlab.sources.tables import read_table
from pairlab.streaming import jobs
from tests.helpers import assert_same

SQL_CASES = [
    ("ingest_response_stream", sql.INGEST_RESPONSE_STREAM),
    ("upsert_response_facts", sql.UPSERT_RESPONSE_FACTS),
    ("stream_pairs_per_type", sql.STREAM_PAIRS_PER_TYPE),
    ("stream_best_epoch", sql.STREAM_BEST_EPOCH),
    ("stream_monthly_screens", sql.STREAM_MONTHLY_SCREENS),
    ("stream_run_scores", sql.STREAM_RUN_SCORES),
]


@pytest.mark.parametrize("name,query", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_stream_query_matches_sql(spark, sf001, duck001, name, query):
    assert_same(getattr(q, name)(spark, sf001), duck001, query)


def _lines(spark, rows):
    t0 = dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc)
    full = []
    for i, (cell, drug, auc, late_days) in enumerate(rows):
        full.append(("SRC", cell, drug, None, auc, *([None] * 9), t0 + dt.timedelta(days=i),
                     t0 + dt.timedelta(days=i + late_days)))
    schema = read_table_schema(spark)
    return spark.createDataFrame(full, schema)


def read_table_schema(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

    names = ["source", "cell", "drug", "study"]
    measures = ["auc", "ic50", "ec50", "ec50se", "r2fit", "einf", "hs", "aac1", "auc1", "dss1"]
    return StructType([StructField(n, StringType()) for n in names]
                      + [StructField(m, DoubleType()) for m in measures]
                      + [StructField("screened_at", TimestampType()), StructField("loaded_at", TimestampType())])


def test_ingest_restart_and_replay(spark, tmp_path):
    src = str(tmp_path / "in")
    work = str(tmp_path / "work")
    # Made-up lines: a replicate with another value, a re-delivered line, a null key and a line 600 days late.
    first = _lines(spark, [("A.1", "CMP.1", 0.5, 1), ("A.1", "CMP.1", 0.7, 1), ("A.2", None, 0.3, 1)])
    first.write.parquet(f"{src}/drug_response.parquet/part=1")
    schema = read_table_schema(spark)

    def run():
        stream = jobs.stream_table(spark, src, "drug_response", schema)
        jobs.ingest_responses(stream, f"{work}/curated", f"{work}/quarantine", f"{work}/checkpoint")

    run()
    second = first.limit(0).unionByName(_lines(spark, [("A.1", "CMP.1", 0.5, 1), ("B.3", "CMP.2", 0.9, 600)]))
    second.write.parquet(f"{src}/drug_response.parquet/part=2")
    run()
    run()
    curated = spark.read.parquet(f"{work}/curated")
    got = sorted((r.cell, r.drug, r.auc) for r in curated.collect())
    assert got == [("A.1", "CMP.1", 0.5), ("A.1", "CMP.1", 0.5), ("A.1", "CMP.1", 0.7), ("B.3", "CMP.2", 0.9)]
    assert spark.read.parquet(f"{work}/quarantine").count() == 1
    batch = spark.read.parquet(f"{src}/drug_response.parquet/part=2").select(*schema.names)
    jobs.ingest_batch(batch, 7, f"{work}/curated", f"{work}/quarantine")
    assert spark.read.parquet(f"{work}/curated").count() == 4


def test_upsert_keeps_latest(spark, tmp_path):
    schema = read_table_schema(spark)
    t = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    row = ["S", "C.1", "D.1", None, 0.2] + [None] * 9 + [t, t + dt.timedelta(days=1)]
    newer = row[:4] + [0.4] + row[5:15] + [t + dt.timedelta(days=5)]
    work = str(tmp_path)
    for i, rows in enumerate(([row], [newer, row])):
        jobs.upsert_batch(spark.createDataFrame([tuple(r) for r in rows], schema), i, f"{work}/v", f"{work}/f",
                          f"{work}/q")
    facts = spark.read.parquet(f"{work}/f").collect()
    assert [(r.auc, r.n_versions) for r in facts] == [(0.4, 2)]
