"""Columns whose values are all equal, spread over several partitions, and
other inputs at the edge of what the operators accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pairlab.operators import profiling as pr
from pairlab.operators import splits
from pairlab.operators.quantiles import exact_quantiles

PARTS = [3, 7]


def constant(spark, parts: int, n: int = 1000):
    return spark.range(n).repartition(parts).withColumn("v", F.lit(0.1))


def test_sources_agree_on_shared_types_and_drugs(spark):
    rows = [("A", "A.1", "d1", 0.1), ("A", "A.1", "d2", 0.3), ("A", "A.2", "d3", 0.5), ("B", "B.1", "d1", 0.2), ("B", "B.1", "d2", 0.4),
            ("C", "C.1", "d1", 0.7), ("C", "C.1", "d2", 0.7), ("D", "D.1", "d3", 0.9), ("D", "D.1", "d3", 0.9)]
    response = spark.createDataFrame(rows, "source string, cell string, drug string, auc double")
    types = spark.createDataFrame([(c, "lung") for c in ("A.1", "A.2", "B.1", "C.1", "D.1")] + [("A.1", "lung")], "cell string, cancer_type string")
    got = {(r.source_a, r.source_b): r for r in pr.source_agreement(response, types).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C"), ("A", "D")}
    assert got["A", "B"].n_pairs == 2 and got["A", "B"].corr == pytest.approx(1) and got["A", "B"].mean_abs_diff == pytest.approx(0.1)
    assert got["A", "C"].corr is None and got["A", "D"].corr is None and got["A", "D"].n_pairs == 1


def test_hold_out_larger_than_the_table_is_an_error(spark):
    with pytest.raises(Exception, match="cannot hold out 50 of 5 rows"):
        splits.holdout_split(spark.range(5).withColumnRenamed("id", "row_id"), 50).collect()


def test_quantiles_with_a_value_that_dominates(spark):
    rows = spark.range(2000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") % 10 < 8, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    want = {r.g: (r.a, r.b) for r in rows.groupBy("g").agg(F.percentile("v", 0.5).alias("a"), F.percentile("v", 0.93).alias("b")).collect()}
    got = {r.g: (r.a, r.b) for r in exact_quantiles(rows, ["g"], "v", [0.5, 0.93], ["a", "b"]).collect()}
    assert {g: pytest.approx(x) for g, x in want.items()} == got
