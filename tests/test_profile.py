"""Profiling, cleaning, export and scaler queries against reference SQL on
DuckDB, the sketch-based queries against exact counts, and the operators on
small tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pairlab.functions.numeric import format_g
from pairlab.operators.quantiles import exact_quantiles
from pairlab.plans import queries_profile as q
from pairlab.plans import reference_sql_profile as sql
from tests.helpers import assert_same

SQL_CASES = [
    ("replicate_variability", sql.REPLICATE_VARIABILITY, 9),
    ("source_agreement", sql.SOURCE_AGREEMENT, 9),
    ("feature_missingness", sql.FEATURE_MISSINGNESS, 9),
    ("drug_coverage", sql.DRUG_COVERAGE, 9),
    ("response_matrix_density", sql.RESPONSE_MATRIX_DENSITY, 9),
    ("measure_correlation", sql.MEASURE_CORRELATION, 9),
    ("gene_drug_associations", sql.GENE_DRUG_ASSOCIATIONS, 6),
    ("repair_response_keys", sql.REPAIR_RESPONSE_KEYS, 9),
    ("late_arrivals_by_source", sql.LATE_ARRIVALS_BY_SOURCE, 9),
    ("validate_response_rows", sql.VALIDATE_RESPONSE_ROWS, 9),
    ("clean_drug_descriptors", sql.CLEAN_DRUG_DESCRIPTORS, 9),
    ("export_training_text", sql.EXPORT_TRAINING_TEXT, 9),
]


@pytest.mark.parametrize("name,query,digits", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_profile_query_matches_sql(spark, sf001, duck001, name, query, digits):
    assert_same(getattr(q, name)(spark, sf001), duck001, query, digits)


def test_approx_pairs_within_error(spark, sf001, duck001):
    exact = {r[0]: (r[1], r[2]) for r in duck001.execute(
        "SELECT t.cancer_type, count(DISTINCT (r.cell, r.drug)), count(DISTINCT r.cell) FROM drug_response r "
        "JOIN cancer_types t ON r.cell = t.cell WHERE t.cancer_type IS NOT NULL AND r.cell IS NOT NULL "
        "AND r.drug IS NOT NULL GROUP BY t.cancer_type").fetchall()}
    got = {r.cancer_type: (r.approx_pairs, r.approx_cells) for r in q.approx_pairs_per_type(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (p, c) in exact.items():
        assert abs(got[k][0] - p) <= 0.05 * p and abs(got[k][1] - c) <= 0.05 * c


def test_approx_auc_quantiles_rank_error(spark, sf001, duck001):
    values = {}
    for d, v in duck001.execute("SELECT drug, auc FROM drug_response WHERE drug IS NOT NULL AND auc IS NOT NULL"
                                ).fetchall():
        values.setdefault(d, []).append(v)
    for r in q.approx_auc_quantiles(spark, sf001).collect():
        vs = sorted(values[r.drug])
        assert r.n == len(vs)
        for p, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i for i, v in enumerate(vs, start=1) if v == x]
            assert ranks and min(abs(k - p * r.n) for k in ranks) <= 0.01 * r.n + 1


def test_exact_quantiles_small(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q1, r.q2, r.q3) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75],
                                                                     ["q1", "q2", "q3"]).collect()}
    assert got == {"a": (4, 1.75, 2.5, 4.75), "b": (1, 5.0, 5.0, 5.0)}


def test_format_g(spark):
    cases = [(0.00012345678, "0.000123457"), (1234567.0, "1.23457e+06"), (100000.0, "100000"), (0.5, "0.5"),
             (1e-5, "1e-05"), (-2.5e10, "-2.5e+10"), (0.0, "0"), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "x double")
    assert [r[0] for r in df.select(format_g(F.col("x"))).collect()] == [t for _, t in cases]


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and x == pytest.approx(y, rel=1e-9, abs=1e-12))
               for x, y in zip(a, b))


def test_exported_lines_are_put_together_once(spark, sf0001):
    lines = q.export_training_text(spark, sf0001)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "format_string" not in plan and "Join" not in plan
    values = [1e300, -2.5e-120, 1e6, 999999.5, 0.0001, 120000.0, 0.0]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", format_g(F.col("v")).alias("g")).collect()
    assert [r.g for r in got] == ["%g" % r.v for r in got]
