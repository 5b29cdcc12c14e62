"""Named model-training queries: boosted trees and linear models on every
fold, best-iteration scoring, feature usage, scheme comparison, a classifier
and the full experiment job.  Each takes ``(spark, root)`` where ``root`` is a
folder holding the project's tables.

The standard-scaled model input is written to a work folder once per query
and read back, so repeated passes of training read stored rows rather than
recomputing the dataset build (and a lost executor recomputes nothing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pairlab.operators import cell_types as ct
from pairlab.operators import cohort as co
from pairlab.operators import splits as sp
from pairlab.operators.features import descriptor_columns, feature_names, gene_columns
from pairlab.plans import build as b
from pairlab.session import materialize, new_work_dir
from pairlab.sources.tables import load_inputs, read_table

TOP_N = 6
K = 5
SCORING_TREES = 30


def _predictions(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Stored predictions of the rows that have a target."""
    return spark.read.parquet(path).where(F.col("y_true").isNotNull()).select(
        F.lit(run_id).alias("run_id"), "fold", "split", "row_id", "y_true", "y_pred")


def infer_missing_types(spark: SparkSession, root: str) -> DataFrame:
    """The most probable cancer type of every screened cell that has expression
    but no type.  Every type's probability is stored for each of these cells,
    and so are the scores of a trial model on cells it did not learn from."""
    rnaseq, work = read_table(spark, root, "cell_rnaseq"), new_work_dir(spark, "missing-types")
    cells = materialize(ct.typed_cells(rnaseq, read_table(spark, root, "cancer_types")), "typed-cells")
    samples, n_genes = cells.where("n_types = 1"), len(gene_columns(rnaseq))
    trial = ct.fit_types(samples.where(~ct.held_out()), n_genes)
    ct.type_scores(trial.best(trial.probabilities(samples.where(ct.held_out())))).write.parquet(f"{work}/scores")

    model = ct.fit_types(samples, n_genes)
    screened = read_table(spark, root, "drug_response").groupBy("cell").agg(F.count(F.lit(1)).alias("n_rows"))
    wanted = cells.where("n_types = 0").select("cell", "ge").join(screened, "cell")
    found = materialize(model.probabilities(wanted).drop("ge"), "type-probabilities")
    names = F.array(*[F.lit(t) for t in model.types])
    found.select("cell", F.inline(F.arrays_zip(names.alias("cancer_type"), F.col("probabilities").alias("probability")))).toDF(
        "cell", "cancer_type", "probability").write.parquet(f"{work}/probabilities")
    return model.best(found).select("cell", "n_rows", "predicted_type", "probability")
