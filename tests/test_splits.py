"""Split operators on small tables built here (exact sizes and laws) and the
split queries against reference SQL or brute force on the project's tables."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pairlab.operators import splits as sp
from pairlab.plans import queries_split as q
from pairlab.plans import reference_sql_split as sql
from tests.helpers import assert_same


def ids(spark, n):
    return spark.range(n).select(F.col("id").alias("row_id"))


def roles(df):
    return Counter(r.role for r in df.collect())


def test_holdout_sizes(spark):
    assert roles(sp.holdout_split(ids(spark, 23), 0.2)) == {"te": 5, "tr": 18}
    assert roles(sp.holdout_split(ids(spark, 10), 3)) == {"te": 3, "tr": 7}
    # 0.7 * 10 is 7 in decimals; in doubles ceil(7.000000000000001) would be 8.
    assert roles(sp.holdout_split(ids(spark, 10), 0.7)) == {"te": 7, "tr": 3}
    with pytest.raises(ValueError):
        sp.holdout_split(ids(spark, 10), 0)


def test_train_val_test_sizes(spark):
    assert roles(sp.train_val_test_split(ids(spark, 23), 0.1, 0.1)) == {"tr": 17, "vl": 3, "te": 3}


def test_holdout_is_repeatable_and_seeded(spark):
    a = {r.row_id for r in sp.holdout_split(ids(spark, 200), 0.2, seed=1).where("role = 'te'").collect()}
    b = {r.row_id for r in sp.holdout_split(ids(spark, 200).repartition(7), 0.2, seed=1)
         .where("role = 'te'").collect()}
    c = {r.row_id for r in sp.holdout_split(ids(spark, 200), 0.2, seed=2).where("role = 'te'").collect()}
    assert a == b and a != c and len(a) == 40


def test_kfold_sizes(spark):
    got = Counter(r.fold for r in sp.kfold_split(ids(spark, 23), 5).collect())
    assert [got[i] for i in range(5)] == [5, 5, 5, 4, 4]
    folds = {r.row_id: r.fold for r in sp.kfold_split(ids(spark, 23), 5).collect()}
    assert [folds[i] for i in range(23)] == sorted(folds.values())
    with pytest.raises(Exception):
        sp.kfold_split(ids(spark, 3), 5).collect()


def test_group_kfold_greedy_example(spark):
    rows = [(g, i) for g, size in zip("abcde", (8, 5, 4, 2, 1)) for i in range(size)]
    df = spark.createDataFrame(rows, "cell string, i int")
    got = {r.cell: r.fold for r in sp.group_kfold_split(df, "cell", 2).collect()}
    assert {c for c, f in got.items() if f == got["a"]} == {"a", "d"}
    assert {c for c, f in got.items() if f != got["a"]} == {"b", "c", "e"}


def test_stratified_holdout_example(spark):
    rows = [(i, 0) for i in range(7)] + [(7 + i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "row_id long, response int")
    out = sp.stratified_holdout_split(df, "response", 0.3).where("role = 'te'")
    assert Counter(r.response for r in out.collect()) == {0: 2, 1: 1}


def test_stratified_kfold_laws(spark):
    rows = [(i, 0 if i % 3 else 1) for i in range(101)]
    df = spark.createDataFrame(rows, "row_id long, response int")
    got = sp.stratified_kfold_split(df, "response", 5).collect()
    assert len(got) == 101 and {r.fold for r in got} == set(range(5))
    for cls in (0, 1):
        c = Counter(r.fold for r in got if r.response == cls)
        assert max(c.values()) - min(c.values()) <= 1
    sizes = Counter(r.fold for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 2


def test_split_plan_small(spark):
    plan = sp.split_plan(ids(spark, 50), seed=3).collect()
    te = {r.row_id for r in plan if r.role == "te"}
    assert len(te) == 5
    for k in (5, 7, 10, 15, 20):
        vl = [r for r in plan if r.k == k]
        assert sorted(r.row_id for r in vl) == sorted(set(range(50)) - te)
        sizes = Counter(r.fold for r in vl)
        assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == k
    assert len([r for r in plan if r.k == 1]) == 5


def test_wide_layout_moves_ids_in_blocks(spark):
    wide = sp.folds_to_wide(ids(spark, 1000).selectExpr("row_id", "int(row_id % 5) AS fold"), 5)
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" in plan and "pivotfirst" not in plan


SQL_CASES = [
    ("kfold_split", sql.KFOLD_SPLIT),
    ("take_split", sql.TAKE_SPLIT),
    ("split_summary", sql.SPLIT_SUMMARY),
    ("group_leakage", sql.GROUP_LEAKAGE),
]


@pytest.mark.parametrize("name,query", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_split_query_matches_sql(spark, sf001, duck001, name, query):
    assert_same(getattr(q, name)(spark, sf001), duck001, query)


def test_random_split_queries(spark, sf001):
    n = q.kfold_split(spark, sf001).count()
    te = math.ceil(Decimal("0.2") * n)
    assert roles(q.holdout_split(spark, sf001)) == {"te": te, "tr": n - te}
    t = math.ceil(Decimal("0.1") * n)
    assert roles(q.train_val_test_split(spark, sf001)) == {"te": t, "vl": t, "tr": n - 2 * t}
    g = q.group_holdout_split(spark, sf001).collect()
    sides = {}
    for r in g:
        sides.setdefault(r.cell, set()).add(r.role)
    assert all(len(s) == 1 for s in sides.values())
    assert sum(1 for s in sides.values() if s == {"te"}) == math.ceil(Decimal("0.2") * len(sides))


def test_group_kfold_query_is_greedy(spark, sf001):
    got = q.group_kfold_split(spark, sf001).collect()
    groups = sorted(((r.n_rows, r.cell) for r in got), key=lambda x: (-x[0], x[1]))
    heap = [(0, f) for f in range(5)]
    want = {}
    for size, cell in groups:
        load, f = heapq.heappop(heap)
        want[cell] = f
        heapq.heappush(heap, (load + size, f))
    assert {r.cell: r.fold for r in got} == want
    per = q.groups_per_split(spark, sf001).collect()
    total = sum(r.n_rows for r in got)
    for r in per:
        fold_rows = sum(x.n_rows for x in got if x.fold == r.fold)
        fold_cells = sum(1 for x in got if x.fold == r.fold)
        assert (r.n_rows, r.n_groups) == ((fold_rows, fold_cells) if r.role == "vl"
                                          else (total - fold_rows, len(got) - fold_cells))


def test_group_kfold_equals_one_by_one_assignment(spark):
    draw = random.Random(3)
    for k in (1, 3, 7):
        sizes = {f"g{i:03d}": draw.choice([1, 1, 1, 2, 5, 5, 17, draw.randint(1, 60)]) for i in range(120)}
        loads, want = [0] * k, {}
        for name, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
            want[name] = loads.index(min(loads))
            loads[want[name]] += size
        df = spark.createDataFrame([(g,) for g, n in sizes.items() for _ in range(n)], "cell string")
        got = sp.group_kfold_split(df, "cell", k).collect()
        assert {r.cell: (r.fold, r.n_rows) for r in got} == {g: (want[g], n) for g, n in sizes.items()} and len(got) == 120


def test_numbered_folds_and_ranges(spark, tmp_path):
    table = spark.range(103).withColumnRenamed("id", "row_id").withColumn("v", F.col("row_id") * 2)
    sorted_folds = {r.row_id: r.fold for r in sp.kfold_split(table, 5).collect()}
    assert {r.row_id: r.fold for r in sp.numbered_folds(table, 5).collect()} == sorted_folds
    table.write.parquet(str(tmp_path / "t"))
    for fold in range(5):
        side = sp.take_split(spark.read.parquet(str(tmp_path / "t")), 5, fold)
        assert {r.row_id: (r.role, r.v) for r in side.collect()} == {i: ("vl" if f == fold else "tr", 2 * i) for i, f in sorted_folds.items()}
    plan = side._jdf.queryExecution().toString()
    assert "Join" not in plan and "PushedFilters: [IsNotNull(row_id), GreaterThanOrEqual" in plan
    with pytest.raises(ValueError):
        sp.take_split(table, 200, 0)
