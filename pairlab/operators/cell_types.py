"""Cancer types of cells that the type map leaves out, predicted from the
expression of cells whose type is known."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.functions.numeric import nan_to_null
from pairlab.operators.features import cell_vectors

HELD_OUT = 5  # one cell of so many is kept out of the trial model


def typed_cells(cell_rnaseq: DataFrame, cancer_types: DataFrame) -> DataFrame:
    """One row per cell with expression: ``cell``, ``ge`` (the smallest vector if
    several are stored), its number of distinct types ``n_types`` (0 if it has
    none) and ``cancer_type``, one of them."""
    cells = cell_vectors(cell_rnaseq).where(F.col("cell").isNotNull()).groupBy("cell").agg(F.min("ge").alias("ge"))
    types = cancer_types.dropna().distinct().groupBy("cell").agg(
        F.count(F.lit(1)).alias("n_types"), F.min("cancer_type").alias("cancer_type"))
    return cells.join(types, "cell", "left").withColumn("n_types", F.coalesce("n_types", F.lit(0)))


@dataclass(frozen=True)
class TypeModel:
    """A logistic model over ``types`` (in byte order), and the gene means that stand in for missing values."""

    types: list[str]
    means: list[float]
    model: LogisticRegressionModel

    def probabilities(self, cells: DataFrame) -> DataFrame:
        """``cells`` with ``probabilities``, one for each of ``types``."""
        scored = self.model.transform(_filled(cells, self.means))
        return scored.select(*cells.columns, vector_to_array("probability").alias("probabilities"))

    def best(self, cells: DataFrame) -> DataFrame:
        """``cells`` of ``probabilities`` with the most probable type (the first of equals) and its ``probability``."""
        top = F.array_max("probabilities")
        names = F.array(*[F.lit(t) for t in self.types])
        return cells.withColumns({"predicted_type": F.element_at(names, F.array_position("probabilities", top).cast("int")), "probability": top})


def _filled(cells: DataFrame, means: list[float]) -> DataFrame:
    known = F.array(*[F.lit(m) for m in means])
    full = F.transform("ge", lambda v, place: F.coalesce(nan_to_null(v), F.get(known, place)))
    return cells.withColumn("features", array_to_vector(full))


def fit_types(samples: DataFrame, n_genes: int) -> TypeModel:
    """Learn ``cancer_type`` from ``ge``. Needs at least one sample; a gene without any value counts as 0."""
    types = sorted(r[0] for r in samples.select("cancer_type").distinct().collect())
    if not types:
        raise ValueError("no cell with expression has exactly one cancer type")
    row = samples.agg(*[F.avg(nan_to_null(F.get("ge", F.lit(k)))) for k in range(n_genes)]).first()
    means = [float(m or 0.0) for m in row]
    label = F.array_position(F.array(*[F.lit(t) for t in types]), F.col("cancer_type")) - 1
    rows = _filled(samples, means).select("features", label.cast("double").alias("label"))
    return TypeModel(types, means, LogisticRegression(family="multinomial", regParam=1e-2, maxIter=50).fit(rows))


def type_scores(predicted: DataFrame) -> DataFrame:
    """One row: ``n`` cells, ``f1_micro`` (the share predicted right, as each cell has one type) and
    ``balanced_accuracy`` (that share per type, averaged)."""
    right = (F.col("predicted_type") == F.col("cancer_type")).cast("int")
    per_type = predicted.groupBy("cancer_type").agg(F.count(F.lit(1)).alias("n"), F.sum(right).alias("right"))
    return per_type.agg(F.sum("n").alias("n"), F.try_divide(F.sum("right"), F.sum("n")).alias("f1_micro"),
                        F.avg(F.col("right") / F.col("n")).alias("balanced_accuracy"))


def held_out():
    """Whether a cell is kept out of the trial model, by a hash of its name."""
    return F.pmod(F.xxhash64("cell"), F.lit(HELD_OUT)) == 0
