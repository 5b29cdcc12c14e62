"""Key repair and gene associations on small tables made up for the tests."""

from __future__ import annotations

import pytest

from pairlab.operators.associations import gene_drug_associations
from pairlab.operators.keys import key_repairs, repair_lines
from pairlab.sources.tables import Inputs


def test_keys_get_their_only_known_spelling(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    response = table([(" a.X1\t", "Cmp.1", 1), (" a.X1\t", "CMP.1", 2), ("A.X1", None, 3), ("b", "é.1", 4), (None, " ", 5)],
                     "cell string, drug string, line int")
    inputs = Inputs(response, table([("A.X1", "lung"), ("A.X1", "skin"), ("B", None), (None, "skin")], "cell string, cancer_type string"),
                    table([("CMP.1",), ("É.1",)], "drug string"), table([("B ", 1.0)], "sample string, g double"),
                    table([("CMP.1", "2"), (None, "3")], "drug string, d string"))
    repairs = key_repairs(inputs)
    assert {tuple(r) for r in repairs.collect()} == {
        ("cell", " a.X1\t", 2, 1, "A.X1"), ("cell", "b", 1, 2, None), ("drug", "Cmp.1", 1, 1, "CMP.1"),
        ("drug", "é.1", 1, 0, None), ("drug", " ", 1, 0, None)}
    assert {tuple(r) for r in repair_lines(response, repairs).collect()} == {
        ("A.X1", "CMP.1", 1), ("A.X1", "CMP.1", 2), ("A.X1", None, 3), ("b", "é.1", 4), (None, " ", 5)}


def test_associations_weigh_cells_alike(spark):
    nan = float("nan")
    lines = [("a", "d", 0.1), ("a", "d", 0.1), ("a", "d", 0.3), ("b", "d", 0.4), ("c", "d", 0.9), ("c", "e", 0.5),
             ("b", "d", nan), (None, "d", 0.7), ("a", None, 0.2), ("x", "d", 0.5)]
    genes = [("a", 1.0, 5.0, None), ("a", 1.0, 5.0, None), ("b", 2.0, 5.0, nan), ("c", 4.5, 5.0, 1.0), (None, 9.0, 9.0, 9.0)]
    got = {(r.drug, r.gene): (r.n_cells, r["corr"]) for r in gene_drug_associations(
        spark.createDataFrame(lines, "cell string, drug string, auc double"),
        spark.createDataFrame(genes, "sample string, g double, `same.all` double, few double")).collect()}
    assert got.pop(("d", "g")) == (3, pytest.approx(1.0))  # responses 0.2, 0.4 and 0.9 rise in line with the gene
    assert got == {("d", "same.all"): (3, None), ("d", "few"): (1, None), ("e", "g"): (1, None), ("e", "same.all"): (1, None), ("e", "few"): (1, None)}
