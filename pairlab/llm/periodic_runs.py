"""Stretches of a text that repeat the same words over and over.

A run is a longest stretch of words with one period. Every window of
``min_length // 3 + 1`` words inside a run of three or more periods occurs
twice in its text, so only passages of such windows are searched, by the
Lyndon words in them (see ``lyndon``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm import text_arrays as ta
from pairlab.llm.lyndon import runs

MIN_LENGTH, MIN_REPEATS = 24, 3

_hash = ta.SpanHash(7)
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _repeated_passages(hashes: np.ndarray, text: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """First and last word (exclusive) of the passages in which runs may lie."""
    size = min_length // 3 + 1
    first, windows = ta.windows(hashes, text, size)
    again = first[ta.repeated(ta.within(windows, text[first]))]
    if len(again):
        cut = np.flatnonzero((np.diff(again) > 1) | (np.diff(text[again]) > 0)) + 1
        for low, high in zip(np.concatenate(([0], cut)), np.concatenate((cut, [len(again)]))):
            if again[high - 1] + size - again[low] >= min_length:
                yield int(again[low]), int(again[high - 1]) + size


def _joined(block: ta.Block, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text, starts, ends = text[kept], starts[kept], ends[kept]
    edges = np.zeros(len(block.data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    gap = ends[:-1][text[1:] == text[:-1]]  # the separator after every word but the last
    inside[gap] = True
    data = block.data.copy()
    data[gap] = ord(" ")
    offsets = np.concatenate(([0], np.cumsum(inside)))[block.offsets]
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))


def _find(min_length: int, min_repeats: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                text, starts, ends = ta.words(block)
                hashes, kept = _hash(block.data, starts, ends), np.ones(len(text), dtype=bool)
                own = np.searchsorted(text, np.arange(len(block) + 1))
                found = []
                for low, high in _repeated_passages(hashes, text, min_length):
                    for start, length, period in runs(hashes[low:high], min_length, min_repeats):
                        kept[low + start + period:low + start + length] = False
                        found.append((text[low], low + start - own[text[low]], length, period))
                columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(columns[0], np.arange(len(block) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c) for c in columns[1:]], names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), lists, _joined(block, text, starts, ends, kept).cast(pa.string())],
                    names=["id", "runs", "collapsed"])
    return find


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
              min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """All runs of every text, and the text with each run cut to one period.

    Returns ``key``; ``runs`` (start and length in words, smallest period),
    ordered by start and period, of at least ``min_length`` words and
    ``min_repeats`` periods; and ``collapsed``, the words that no run holds
    after its first period, joined by one space. Null texts and texts without
    words have no runs and an empty ``collapsed``. Repeated rows get the same
    answer; other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("runs are found from three periods on")
    found = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _find(min_length, min_repeats), f"id long, runs {_RUNS}, collapsed string")
    return found.withColumnRenamed("id", key)


def run_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: how many runs it has, the one with the most periods, and digests of all runs and of the collapsed text.

    The exponent is length by period; ties go to the smallest start, then the
    smallest period. Without runs its four columns are null.
    """
    # Exponents are compared as fractions, without rounding.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
                      lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("top", top).select(
        key, F.size("runs").cast("long").alias("n_runs"), *[F.col(f"top.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
