"""Rows of two tables without keys, put together by position. The texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pairlab.sources.unkeyed import CSV_OPTIONS, read_training_rows

ODD = ['plain', ' outer blanks ', 'a,b', 'say "so"', 'two\nlines', '', "it's", '"', 'é;\t']


def test_rows_belong_together_by_position(spark, tmp_path):
    rows = [(i, None if i % 7 == 3 else i / 7, ODD[i % len(ODD)], f"d{i}", None if i % 5 == 1 else i / 3, i * 0.1) for i in range(203)]
    table = spark.createDataFrame(rows, "row_id long, auc double, cell string, drug string, GE_A double, B double")
    for name, parts, write in (("x", 5, lambda t, p: t.select("GE_A", "B").write.parquet(p)),
                               ("y", 3, lambda t, p: t.select("auc", "cell", "drug").write.options(**CSV_OPTIONS).csv(p)),
                               ("short", 2, lambda t, p: t.where("row_id > 0").select("auc", "cell", "drug").write.options(**CSV_OPTIONS).csv(p))):
        write(table.repartitionByRange(parts, "row_id").sortWithinPartitions("row_id"), str(tmp_path / name))
    want = [(i, auc, cell, drug, [a], [b]) for i, auc, cell, drug, a, b in rows]
    for _ in range(2):
        found = read_training_rows(spark, str(tmp_path / "x"), str(tmp_path / "y"))
        assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == want
    assert found.where(F.col("row_id") == 6).count() == 1
    with pytest.raises(ValueError):
        read_training_rows(spark, str(tmp_path / "x"), str(tmp_path / "short"))


def test_rows_are_not_broadcast(spark, tmp_path):
    table = spark.range(50).selectExpr("id * 0.5D AS GE_A", "id * 0.1D AS B", "id * 1.0D AS auc", "'c' AS cell", "'d' AS drug")
    table.select("GE_A", "B").coalesce(1).write.parquet(str(tmp_path / "x"))
    table.select("auc", "cell", "drug").coalesce(1).write.options(**CSV_OPTIONS).csv(str(tmp_path / "y"))
    found = read_training_rows(spark, str(tmp_path / "x"), str(tmp_path / "y"))
    assert found.count() == 50
    # One broadcast a side tells where each file starts; the rows themselves are sorted and merged.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
