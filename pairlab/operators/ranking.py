"""Exact, repeatable row numbering without a single-partition window.

A window with no ``partitionBy`` sends every row to one task.  Instead each
row gets a seeded MD5 hash; its leading hex digits pick one of ``16**digits``
buckets.  Counts per bucket (a table bounded by ``16**digits`` rows) give
each bucket's offset, and a window partitioned by bucket numbers the rows
inside it.  The result equals a global ``row_number()`` ordered by
``(hash, tie-breakers)`` and does not depend on partitioning or file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlab.session import materialize

NULL_MARK = "\\N"
# Target values below this magnitude enter the hash as whole millionths, others as they are.
HASH_VALUE_LIMIT = 1e12


def value_code(x: Column) -> Column:
    """A double as an integer text both SQL engines print the same way."""
    return F.when(F.abs(x) < F.lit(HASH_VALUE_LIMIT), F.floor(x * F.lit(1e6)).cast("bigint").cast("string")).otherwise(
        x.cast("string"))


def seeded_hash(seed: int, salt: str, *parts: Column) -> Column:
    """MD5 hex of ``seed:salt:part1:part2...`` with nulls written as ``\\N``."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_MARK)) for p in parts]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *texts))


def exact_positions(df: DataFrame, hash_col: str, tie_breakers: Sequence[Column] = (),
                    out: str = "pos", digits: int = 3, within: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the order
    ``(hash_col, *tie_breakers)``, counted separately for each value of the
    ``within`` columns (for example per class).

    ``digits`` hex digits give ``16**digits`` buckets per ``within`` value.
    Without ``within`` the offset table has at most ``16**digits`` rows, so
    broadcasting it is safe at any data size; with it, the optimizer decides.
    """
    if not 1 <= digits <= 5:
        raise ValueError("digits must be between 1 and 5")
    keys = list(within)
    bucket = F.substring(F.col(hash_col), 1, digits)
    # Both the bucket counts and the numbering read these rows: stored, the plan above them runs once.
    tagged = materialize(df.withColumn("_bucket", bucket), "numbering")
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if not keys:
        offsets = F.broadcast(offsets)
    order = Window.partitionBy(*keys, "_bucket").orderBy(F.col(hash_col), *tie_breakers)
    return (
        tagged.join(offsets, [*keys, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.row_number().over(order) - F.lit(1)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def number_rows(df: DataFrame, key_parts: Sequence[Column], tie_breakers: Sequence[Column] = (),
                seed: int = 0, salt: str = "rows", out: str = "row_id") -> DataFrame:
    """Shuffle rows repeatably and number them 0..n-1.

    The order is the seeded hash of ``key_parts`` then ``tie_breakers``; it
    depends only on the seed and row contents.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, salt, *key_parts))
    return exact_positions(hashed, "_h", tie_breakers, out=out).drop("_h")
