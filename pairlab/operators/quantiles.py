"""Exact quantiles per group without holding a group in one task.

Spark's ``percentile`` buffers every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows lands on one
executor.  Here the values are range-partitioned and sorted across the
cluster (``sorted_positions``), each group's rows are then contiguous, and
the two order statistics around rank ``p·(n-1)`` are picked by position
and interpolated linearly, as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.operators.sorting import sorted_positions


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group of ``by`` with at least one non-null ``value``: ``n``
    and one column per probability (``names``, default ``q<p>``), each the
    linearly interpolated quantile at 0-based rank ``p·(n-1)``."""
    by = list(by)
    names = list(names or [f"q{p}" for p in probs])
    data = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Equal values are counted first, so that a frequent one is a single row of the sort.
    counted = data.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = sorted_positions(counted, [*[F.col(c).asc_nulls_first() for c in by], F.col("_v")], out="_pos", weight="_c")
    groups = ranked.groupBy(*by).agg(F.sum("_c").alias("n"), F.min("_pos").alias("_start"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in by]
    first = F.col("_pos") - F.col("_start")
    picks = []
    for i, p in enumerate(probs):
        rank = F.lit(float(p)) * (F.col("n") - 1)
        for end, at in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            picks.append(F.max(F.when((first <= at) & (at < first + F.col("_c")), F.col("_v"))).alias(f"_{end}{i}"))
    found = (ranked.alias("r").join(groups.alias("g"), same)
             .select(*[F.col(f"r.{c}").alias(c) for c in by], "n", "_start", "_pos", "_c", "_v").groupBy(*by, "n").agg(*picks))
    part = lambda p: F.lit(float(p)) * (F.col("n") - 1) - F.floor(F.lit(float(p)) * (F.col("n") - 1))
    return found.select(*by, "n", *[(F.col(f"_lo{i}") + part(p) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
                                    for i, (p, name) in enumerate(zip(probs, names))])
