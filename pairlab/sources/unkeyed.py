"""Tables stored without keys, whose rows belong together by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlab.operators.features import CELL_PREFIX

#: Text as it was written: quotes doubled, outer blanks kept, line breaks inside quotes, and null apart from empty.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def with_row_ids(table: DataFrame, split_files: bool = True, out: str = "row_id") -> DataFrame:
    """``table``, as read from files, with the position of each row in the whole table, from 0.

    Files count in the order of their names, so each read gives the same ids.
    Parquet knows a row's place in its file. Text with ``multiLine`` does not,
    but is never split (``split_files=False``), so its rows are counted as the
    file is read. One row per file is broadcast.
    """
    place = F.col("_metadata.row_index") if split_files else F.monotonically_increasing_id()
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), place.alias("_place"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return rows.join(F.broadcast(files), "_file").withColumn(out, F.col("_place") + F.col("_offset")).drop("_file", "_place", "_offset")


def read_training_rows(spark: SparkSession, features: str, labels: str, schema: str = "auc double, cell string, drug string") -> DataFrame:
    """Features (Parquet, one column each) and labels (comma-separated text
    with a header), put together by position: row_id, the labels, ``ge`` and ``dd``.

    Tables of different lengths are an error.  Both sides are sorted by
    position: compressed files can look small enough to broadcast when their
    rows are not.
    """
    x, y = spark.read.parquet(features), spark.read.options(**CSV_OPTIONS).schema(schema).csv(labels)
    if (n := x.count()) != (m := y.count()):
        raise ValueError(f"{n} rows of features, but {m} of labels")
    side = lambda own: F.array(*[F.col(f"`{c}`") for c in x.columns if c.startswith(CELL_PREFIX) == own])
    vectors = with_row_ids(x).select("row_id", side(True).alias("ge"), side(False).alias("dd"))
    return with_row_ids(y, split_files=False).join(vectors.hint("merge"), "row_id").select("row_id", *y.columns, "ge", "dd")
