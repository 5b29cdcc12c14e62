"""Repair cell and drug keys of response lines that match no known key only
because of case or blanks around them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlab.sources.tables import Inputs

BLANKS = " \t\r\n"


def plain_key(key: Column) -> Column:
    """``key`` without outer blanks and with a to z in capitals; other letters stay as they are."""
    return F.translate(F.btrim(key, F.lit(BLANKS)), string.ascii_lowercase, string.ascii_uppercase)


def known_keys(inputs: Inputs) -> DataFrame:
    """``kind`` (cell or drug) and ``key`` of every cell and drug that the lists and feature tables name."""
    sources = [("cell", inputs.cancer_types, "cell"), ("cell", inputs.cell_rnaseq, "sample"),
               ("drug", inputs.drug_allow, "drug"), ("drug", inputs.drug_descriptors, "drug")]
    parts = [table.select(F.lit(kind).alias("kind"), F.col(column).alias("key")) for kind, table, column in sources]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3]).dropna().distinct()


def key_repairs(inputs: Inputs) -> DataFrame:
    """One row per ``kind`` and response ``key`` that is not known as it stands:
    its lines (``n_rows``), the known keys it may stand for (``n_matches``) and
    that key if there is exactly one (``repaired``)."""
    known = known_keys(inputs)
    pair = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("key")) for kind in ("cell", "drug")])
    used = inputs.response.select(F.inline(pair)).dropna().groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = known.groupBy("kind", plain_key(F.col("key")).alias("plain")).agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("spelling"))
    return used.join(known, ["kind", "key"], "left_anti").withColumn("plain", plain_key(F.col("key"))).join(
        spellings, ["kind", "plain"], "left").select(
        "kind", "key", "n_rows", F.coalesce("n", F.lit(0)).cast("long").alias("n_matches"),
        F.when(F.col("n") == 1, F.col("spelling")).alias("repaired"))


def repair_lines(response: DataFrame, repairs: DataFrame) -> DataFrame:
    """All response lines, with the known spelling of ``cell`` and ``drug`` where ``repairs`` has one."""
    columns = response.columns
    for kind in ("cell", "drug"):
        spelling = repairs.where((F.col("kind") == kind) & F.col("repaired").isNotNull()).select(
            F.col("key").alias(kind), F.col("repaired").alias("_repaired"))
        response = response.join(spelling, kind, "left").withColumn(kind, F.coalesce("_repaired", kind)).drop("_repaired")
    return response.select(columns)
