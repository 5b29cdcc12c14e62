"""Predicted cancer types, on cells made up for the test and on the stored tables."""

from __future__ import annotations

import random

import pytest

from pairlab.operators import cell_types as ct
from pairlab.plans import queries_models as q


def test_types_are_learnt_from_cells_with_one_type(spark):
    draw, nan = random.Random(3), float("nan")
    genes = [(f"{t}{k}", draw.gauss(m, 0.3), None if k == 3 else draw.gauss(-m, 0.3), nan) for t, m in (("a", 2.0), ("b", -2.0)) for k in range(20)]
    genes += [genes[0], ("new", 2.1, None, nan), ("both", 0.0, 0.0, 1.0), (None, 1.0, 1.0, 1.0)]
    types = [(g[0], {"a": "skin", "b": "lung"}[g[0][0]]) for g in genes[:40]] + [("a0", "skin"), ("both", "lung"), ("both", "skin"), ("new", None)]
    types = [t for t in types if t[0] != "b7"]
    cells = ct.typed_cells(spark.createDataFrame(genes, "sample string, g double, h double, none double"),
                           spark.createDataFrame(types, "cell string, cancer_type string")).cache()
    assert {r.cell: r.n_types for r in cells.collect() if r.n_types != 1} == {"new": 0, "b7": 0, "both": 2}
    model = ct.fit_types(cells.where("n_types = 1"), 3)
    assert model.types == ["lung", "skin"]
    found = model.best(model.probabilities(cells))
    assert {r.cell: r.predicted_type for r in found.where("n_types = 0").collect()} == {"new": "skin", "b7": "lung"}
    assert tuple(ct.type_scores(found.where("n_types = 1")).first()) == (39, 1.0, 1.0)
    with pytest.raises(ValueError):
        ct.fit_types(cells.where("false"), 3)


def test_every_untyped_screened_cell_is_predicted(spark, sf001, duck001):
    got = {r.cell: r for r in q.infer_missing_types(spark, sf001).collect()}
    want = dict(duck001.execute(
        "SELECT cell, count(*) FROM drug_response WHERE cell IN (SELECT sample FROM cell_rnaseq) "
        "AND cell NOT IN (SELECT cell FROM cancer_types WHERE cancer_type IS NOT NULL AND cell IS NOT NULL) GROUP BY cell").fetchall())
    types = {r[0] for r in duck001.execute("SELECT DISTINCT cancer_type FROM cancer_types").fetchall()}
    assert want and {c: r.n_rows for c, r in got.items()} == want
    assert all(r.predicted_type in types and 1 / len(types) <= r.probability <= 1 for r in got.values())
