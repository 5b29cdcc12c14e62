"""Reader of the folders that training runs leave behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Log files by name, with what turns their epoch numbers into ones counted from 1.
LOG_FILES = {"training.log": 1, "krs_history.csv": 0}
METRICS = ["loss", "mean_absolute_error", "val_loss", "val_mean_absolute_error", "lr"]


def _decoded(text: Column) -> Column:
    """Percent-encoded text as it was; a plus sign stays one."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _folder(part: Column) -> Column:
    """The value that a folder stands for: its name, or what follows ``name=`` in folders that Spark has written."""
    value = F.regexp_extract(part, "^(?:run_id|fold|log_file)=(.*)$", 1)
    return F.when(value == "", part).when(value != "__HIVE_DEFAULT_PARTITION__", _decoded(value))


def read_run_folders(spark: SparkSession, base: str) -> DataFrame:
    """The training histories below ``base``, one row per distinct log line.

    Logs lie at ``<run>/<fold>/<log file>``, as plain files or as Spark writes
    them (``run_id=<run>/fold=<fold>/log_file=<log file>/part-...``). They are
    comma-separated, and each names its columns in its first line, in any
    order; a metric without a column is null, as are empty fields and ``nan``.
    A log is read whole: it has one line per epoch of one fold.
    """
    path = F.regexp_replace("_metadata.file_path", "/part-[^/]*$", "")
    names = "|".join(name.replace(".", "[.]") for name in LOG_FILES)
    files = (spark.read.option("recursiveFileLookup", True).text(base, wholetext=True)
             .where(F.col("_metadata.file_path").rlike(f"/(log_file=)?({names})(/part-[^/]*)?$"))
             .select(F.slice(F.split(path, "/"), -3, 3).alias("at"), F.split(F.trim("value"), r"\r?\n").alias("lines")))
    part = lambda k: _folder(_decoded(F.col("at")[k]))
    lines = files.select(part(0).alias("run_id"), F.regexp_extract(part(1), r"(\d+)$", 1).try_cast("int").alias("fold"), part(2).alias("log_file"),
                         F.split(F.col("lines")[0], ",").alias("names"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    fields = F.split("line", ",")
    value = lambda name: F.trim(F.try_element_at(fields, F.nullif(F.array_position("names", name), F.lit(0)).cast("int")))
    first = F.create_map(*[F.lit(x) for pair in LOG_FILES.items() for x in pair])
    number = lambda name: F.nullif(value(name).try_cast("double"), F.lit(float("nan"))).alias(name)
    return lines.where("trim(line) != ''").select(
        "run_id", "fold", "log_file", (value("epoch").try_cast("double") + first[F.col("log_file")]).cast("int").alias("epoch"),
        *map(number, METRICS)).distinct()
