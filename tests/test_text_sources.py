"""Round trips through the raw text formats: tables written as delimited text
and read back equal the originals."""

from __future__ import annotations

import pytest


def test_multiset_gap_counts_repeats_and_nulls(spark):
    from pairlab.plans.queries_profile import _multiset_gap

    a = spark.createDataFrame([("x", 1.0), ("x", 1.0), (None, None), ("y", 2.0)], "k string, v double")
    b = spark.createDataFrame([("x", 1.0), (None, None), ("z", 3.0)], "k string, v double")
    r = _multiset_gap("t", a, b).first()
    assert (r.n_rows, r.n_read, r.only_in_table, r.only_in_text) == (4, 3, 2, 1)
