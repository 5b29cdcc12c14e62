"""Named jobs over the text tables of one folder, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlab.llm import decontamination as dc
from pairlab.llm import line_dedup as ld
from pairlab.llm import main_text as mt
from pairlab.llm import near_duplicates as nd
from pairlab.llm import packing as pk
from pairlab.llm import pseudo_likelihood as pl
from pairlab.llm import quality_classifier as qc
from pairlab.llm import quality_rules as qr
from pairlab.llm import simhash as sh
from pairlab.llm import token_counts as tc
from pairlab.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is good enough to keep."""
    return qr.quality_report(read_table(spark, root, "documents"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines that three or more documents share stay in the last of them only: counts and a digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return ld.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pk.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, and the one of each group that stays."""
    return nd.near_duplicates(read_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    return tc.token_counts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return qc.quality_scores(docs, qc.fit(docs, read_table(spark, root, "labels")))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without what surrounds it."""
    pages = read_table(spark, root, "pages")
    return mt.extract_main_text(pages, mt.learn_weights(pages))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return dc.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def pseudo_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's tokens are, each given the two on either side."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    encoded = pl.encode(read_table(spark, root, "documents"), tokenizer)
    return pl.pseudo_likelihood(encoded, pl.fit(encoded, tokenizer))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The 64-bit fingerprint of every document, and its group of fingerprints that differ in four bits at most."""
    return sh.fingerprint_groups(read_table(spark, root, "documents"))
