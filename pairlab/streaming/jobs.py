"""Structured Streaming jobs over arriving response lines, training logs and
prediction files.

Every job reads its input with an explicit schema, keeps its progress in a
checkpoint folder and writes idempotently, so a stopped job restarted on the
same checkpoint neither loses nor repeats rows:

* appends (curated responses) anti-join the batch against the rows already
  stored in the months the batch touches, so a replayed batch adds nothing;
* upserts rewrite only the screening-month partitions the batch touches
  (dynamic partition overwrite), recomputed from the stored versions;
* small running aggregates (per cell, per run, per source and month) run in
  complete mode, their state bounded by the number of groups, and replace
  their sink table on every batch.

``run_available`` drives a job over everything that has arrived and stops;
on a cluster the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pairlab.functions.numeric import nan_to_null
from pairlab.functions.timeparts import days_between, utc_month
from pairlab.sources.tables import table_path

LATE_DAYS = 90.0
MONTH = "month"
MEASUREMENT_KEY = ["source", "cell", "drug", "screened_at"]


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` below ``root``: the folder
    ``{root}/{name}.parquet`` when it is one, else files of that name in ``root``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; fails if the query fails."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _same_row(cols: Sequence[str]):
    return [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]


def append_new_rows(batch: DataFrame, table: str, partition: str = MONTH) -> DataFrame:
    """Distinct rows of ``batch`` (which carries ``partition``) that are not yet
    in ``table``, compared on every column with null equal to null.  Only the
    partitions the batch touches are read from the table."""
    spark = batch.sparkSession
    new = batch.distinct()
    if _exists(spark, table):
        # Literal values prune the scan; the calendar bounds how many there are.
        touched = [r[0] for r in new.select(partition).distinct().collect()]
        stored = spark.read.parquet(table).where(F.col(partition).isin(touched) | F.col(partition).isNull())
        new = new.alias("a").join(stored.alias("b"), _same_row(new.columns), "left_anti")
    new.write.mode("append").partitionBy(partition).parquet(table)
    return new


def ingest_batch(batch: DataFrame, batch_id: int, curated: str, quarantine: str) -> None:
    """One micro-batch of response lines: rows with a null cell or drug go to
    the quarantine table (rewritten per batch id, so a replay replaces them);
    the others are appended to the curated table once."""
    batch = batch.persist()
    bad = batch.where(F.col("cell").isNull() | F.col("drug").isNull())
    (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
    good = batch.where(F.col("cell").isNotNull() & F.col("drug").isNotNull()).withColumn(
        MONTH, utc_month(F.col("screened_at")))
    append_new_rows(good, curated)
    batch.unpersist()


def ingest_responses(stream: DataFrame, curated: str, quarantine: str, checkpoint: str) -> None:
    """Append clean, de-duplicated response lines to ``curated``, partitioned
    by screening month."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, curated, quarantine))
    run_available(writer, checkpoint)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per measurement key: the latest arrival (then the greatest
    auc, nulls lowest) and the number of distinct versions."""
    pick = F.max(F.struct("loaded_at", "auc", "study", "ic50"))
    g = versions.groupBy(*MEASUREMENT_KEY, MONTH).agg(pick.alias("v"), F.count(F.lit(1)).alias("n_versions"))
    return g.select(*MEASUREMENT_KEY, F.col("v.study").alias("study"), F.col("v.auc").alias("auc"),
                    F.col("v.ic50").alias("ic50"), F.col("v.loaded_at").alias("loaded_at"), "n_versions", MONTH)


def upsert_batch(batch: DataFrame, batch_id: int, versions: str, facts: str, quarantine: str) -> None:
    """Store the batch's new versions, then rewrite the facts of every month
    the batch touches from all stored versions of those months."""
    spark = batch.sparkSession
    ingest_batch(batch, batch_id, versions, quarantine)
    months = [r[0] for r in batch.where(F.col("cell").isNotNull() & F.col("drug").isNotNull())
              .select(utc_month(F.col("screened_at")).alias(MONTH)).distinct().collect()]
    touched = spark.read.parquet(versions).where(F.col(MONTH).isin(months))
    (latest_versions(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(facts))


def upsert_responses(stream: DataFrame, versions: str, facts: str, quarantine: str, checkpoint: str) -> None:
    """Merge arriving lines into ``facts``, one row per measurement key."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, versions, facts, quarantine))
    run_available(writer, checkpoint)


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A batch function that replaces ``path`` with the batch (complete mode)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def run_complete(agg: DataFrame, path: str, checkpoint: str) -> None:
    run_available(agg.writeStream.outputMode("complete").foreachBatch(replace_table(path)), checkpoint)


def tested_drugs_per_cell(stream: DataFrame) -> DataFrame:
    """Running count of distinct tested drugs per cell; the de-duplication
    state holds each (cell, drug) pair once."""
    pairs = stream.where(F.col("cell").isNotNull() & F.col("drug").isNotNull()).select("cell", "drug")
    return pairs.dropDuplicates(["cell", "drug"]).groupBy("cell").agg(F.count(F.lit(1)).alias("n_drugs"))


def pairs_per_type_from_cells(cell_counts: DataFrame, cancer_types: DataFrame) -> DataFrame:
    """Typed (cell, drug) rows per cancer type from per-cell drug counts: each
    listing of a cell counts its drugs, an untested cell counting 1."""
    listed = cancer_types.where(F.col("cancer_type").isNotNull()).select("cell", "cancer_type")
    n = F.greatest(F.coalesce(F.col("n_drugs"), F.lit(0)), F.lit(1))
    return listed.join(cell_counts, "cell", "left").groupBy("cancer_type").agg(F.sum(n).cast("bigint").alias("n_pairs"))


def running_best_epoch(stream: DataFrame) -> DataFrame:
    """Per (run_id, fold): best valid val_loss with its earliest 1-based
    epoch, and the distinct epochs seen.  The per-run state is one struct and
    the set of its epochs, bounded by the run's epoch cap."""
    epoch = F.when(F.col("log_file") == "training.log", F.col("epoch") + 1).otherwise(F.col("epoch")).cast("int")
    v = nan_to_null(F.col("val_loss"))
    rows = stream.select("run_id", "fold", epoch.alias("epoch"), v.alias("v"))
    g = rows.groupBy("run_id", "fold").agg(
        F.min(F.when(F.col("v").isNotNull(), F.struct("v", "epoch"))).alias("b"),
        F.size(F.collect_set("epoch")).cast("bigint").alias("n_epochs"))
    return g.select("run_id", "fold", F.col("b.epoch").alias("best_epoch"), F.col("b.v").alias("best_value"),
                    "n_epochs")


def monthly_screens(stream: DataFrame) -> DataFrame:
    """Rows, late rows and mean auc per source and UTC screening month."""
    late = days_between(F.col("loaded_at"), F.col("screened_at")) > F.lit(LATE_DAYS)
    return stream.groupBy("source", utc_month(F.col("screened_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late"), F.avg("auc").alias("mean_auc"))


def running_scores(stream: DataFrame, runs: DataFrame) -> DataFrame:
    """n, mean absolute error and mean squared error per regression run,
    fold and split; a prediction row repeated across batches counts once."""
    reg = runs.where(F.col("model_name") != "nn_cls0").select("run_id")
    rows = stream.where(F.col("y_pred").isNotNull()).join(reg, "run_id", "left_semi")
    e = F.col("y_true") - F.col("y_pred")
    return rows.dropDuplicates(["run_id", "fold", "split", "row_id"]).groupBy("run_id", "fold", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
