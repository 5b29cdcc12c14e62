"""Queries over runs, histories and predictions against reference SQL on
DuckDB, the sequential training rules against a direct simulation, and the
scores on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pairlab.plans import queries_runs as q
from pairlab.plans import reference_sql_runs as sql
from tests.helpers import assert_same

SQL_CASES = [
    ("cyclical_rate_audit", sql.CYCLICAL_RATE_AUDIT),
]


@pytest.mark.parametrize("name,query", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_run_query_matches_sql(spark, sf001, duck001, name, query):
    df = getattr(q, name)(spark, sf001)
    if name == "cyclical_rate_audit":
        # Relative differences near zero are rounding noise; compare them absolutely.
        df = df.withColumn("rel_diff", F.round("rel_diff", 12))
        query = f"SELECT * REPLACE (round(rel_diff, 12) AS rel_diff) FROM ({query})"
    assert_same(df, duck001, query)


def history(spark, values, run="r", fold=0):
    rows = [(run, fold, e + 1, v) for e, v in enumerate(values)]
    return spark.createDataFrame(rows, "run_id string, fold int, epoch int, val_loss double")


def simulate_stop(values, patience):
    best, wait = math.inf, 0
    for e, v in enumerate(values, start=1):
        if v is not None and not math.isnan(v) and v < best:
            best, wait = v, 0
        else:
            wait += 1
        if wait == patience:
            return e
    return None


def simulate_plateau(values, lr, factor=0.75, patience=20, min_delta=1e-4, cooldown=3, min_lr=1e-9):
    best, wait, cool, cuts = math.inf, 0, 0, []
    for e, v in enumerate(values, start=1):
        if cool > 0:
            cool -= 1
            wait = 0
        if v is not None and not math.isnan(v) and v < best - min_delta:
            best, wait = v, 0
        elif cool == 0:
            wait += 1
            if wait >= patience:
                if lr > min_lr:
                    lr = max(lr * factor, min_lr)
                    cuts.append((e, lr))
                cool, wait = cooldown, 0
    return cuts


def preds(spark, yt, yp, split="te"):
    rows = [("r", 0, split, i, float(a), None if b is None else float(b)) for i, (a, b) in enumerate(zip(yt, yp))]
    return spark.createDataFrame(rows, "run_id string, fold int, split string, row_id long, y_true double, "
                                       "y_pred double")
