"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.session import new_work_dir


def _to_smallest(links: DataFrame, below: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node ``a``: those above ``a``, or with ``below`` those under it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.where("b < a") if below else both
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a").where(F.lit(True) if below else F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.unionByName(least.select("a", F.col("m").alias("b"))) if below else moved).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each linked ``node`` can reach over ``links`` (long columns ``a``, ``b``).

    Links are turned in rounds until all nodes hang on the smallest of their
    component. Each round is written to the shared work folder, so a lost
    executor costs one round at most. Loops and repeated links do no harm;
    without links the result is empty.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")
    links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{work}/0")
    now, last, turn = spark.read.parquet(f"{work}/0"), None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        last, turn = state, turn + 1
        _to_smallest(_to_smallest(now, below=False), below=True).distinct().write.parquet(f"{work}/{turn}")
        now = spark.read.parquet(f"{work}/{turn}")
