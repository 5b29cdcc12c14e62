"""Exact positions in a sort order, computed without a single-partition window.

The rows are range-partitioned and sorted, then written to the checkpoint
folder so that partition contents are fixed.  A monotonically increasing id
then encodes (partition, index in partition); per-partition counts (a table
with one row per partition) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlab.session import checkpoint_root

_INDEX_BITS = 33


def sorted_positions(df: DataFrame, order: Sequence[Column], out: str = "pos",
                     partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order``.  With
    ``weight`` a row stands for that many rows, and ``out`` is where they start.

    Rows that tie in ``order`` get adjacent positions in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    with_id = fixed.withColumn("_id", F.monotonically_increasing_id())
    with_id = with_id.withColumn("_part", F.shiftright(F.col("_id"), _INDEX_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    counts = with_id.groupBy("_part").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    if weight:
        before = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        with_id = with_id.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    return (with_id.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_id", "_part", "_local", "_offset"))
