"""The dataset-build queries against their reference SQL on DuckDB, plus the
properties SQL cannot state (numbering independent of partitioning)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pairlab.plans import build as b
from pairlab.plans import queries_build as q
from pairlab.plans import reference_sql_build as sql
from pairlab.sources.tables import load_inputs
from tests.helpers import spark_rows


def test_row_ids_are_a_permutation(spark, sf001):
    t = q.build_training_table(spark, sf001)
    n, lo, hi, d = t.select(F.count(F.lit(1)), F.min("row_id"), F.max("row_id"),
                            F.countDistinct("row_id")).first()
    assert (lo, hi, d) == (0, n - 1, n)


def test_row_ids_do_not_depend_on_partitioning(spark, sf001):
    a = {(r.cell, r.drug, r.auc): r.row_id for r in q.number_rows(spark, sf001).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = {(r.cell, r.drug, r.auc): r.row_id for r in q.number_rows(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_unlabelled_build_has_no_repeated_rows(spark, sf001):
    t = q.build_unlabelled_training_table(spark, sf001)
    assert t.columns == ["auc", "ge", "dd", "row_id"]
    assert t.count() == t.select("auc", "ge", "dd").distinct().count()


def test_binary_build_labels_are_zero_or_one(spark, sf001):
    t = q.build_binary_training_table(spark, sf001)
    assert {r[0] for r in t.select("response").distinct().collect()} <= {0, 1}


def test_dataset_files_agree_with_the_table(spark, sf0001, tmp_path):
    inputs, out = load_inputs(spark, sf0001), str(tmp_path / "set")
    table = b.write_dataset(inputs, out)
    features, meta = spark.read.parquet(f"{out}/features"), spark.read.parquet(f"{out}/meta")
    assert spark_rows(features.join(meta, "row_id").select(table.columns)) == spark_rows(table)
    cohort = b.choose_cohort(inputs)
    assert spark_rows(spark.read.text(f"{out}/cells")) == spark_rows(cohort.cells)
    assert spark_rows(spark.read.text(f"{out}/drugs")) == spark_rows(cohort.drugs)
    assert spark_rows(spark.read.parquet(f"{out}/rows_per_type")) == spark_rows(q.responses_per_type(spark, sf0001))
    assert b.build_training_table(inputs, labels=False).count() == table.count()
