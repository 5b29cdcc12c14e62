"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units after them and names turn into typed
placeholders. A capital at the start of a sentence may be a name or not, so
each text has one template for either reading, and its plain words as a third
form. Windows of each form are joined by their hash; those of mostly
placeholders tell too little and keep their plain words in every form.
A match counts only if the placeholders stand for each other consistently
along the whole passage, as they do when a question was asked again with other
values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.llm import text_arrays as ta
from pairlab.llm.bit_filter import bitmap_of, may_hold

WINDOW, SHORTEST = 10, 5
#: Items of fewer windows' lengths than this are looked for by short windows too, as one changed word breaks most long ones.
FEW_WINDOWS = 3
#: Units of measure that become a placeholder after a number.
UNITS = ("mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds "
         "ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent degree degrees").split()
NUMBER, UNIT, NAME = 1, 2, 3

_hash = ta.SpanHash(5, lower=True)
_DIGIT = ta.byte_set(b"0123456789")
_UPPER = ta.byte_set(bytes(range(ord("A"), ord("Z") + 1)))
_WORD = ta.byte_set(bytes([*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]))
_STOP = ta.byte_set(b".!?:\n")
_units = ta.as_block(pa.array([" ".join(UNITS)]))
_unit_hashes = np.sort(_hash(_units.data, *ta.words(_units)[1:]))
PLAIN, INNER_NAMES, ALL_NAMES = range(3)
_ROWS = "hash long, form int, size int, id long, at int, n int, slots array<long>"


def template(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, types (0: as it is; a row for each form) and hash of every word."""
    data, inside = block.data, _WORD[block.data]
    if len(data) > 2:  # 3.5 and 1,000 are one word
        joint = ((data == ord(".")) | (data == ord(",")))[1:-1] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
        inside[1:-1] |= joint
    text, starts, ends = ta.runs(block, ~inside)
    kind = np.zeros((3, len(text)), dtype=np.int64)
    if not len(text):
        return text, kind, np.zeros(0, dtype=np.uint64)
    hashes = _hash(data, starts, ends)
    follows = np.concatenate(([False], text[1:] == text[:-1]))
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    inner = follows & np.concatenate(([False], stops[starts[1:]] == stops[ends[:-1]]))
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = _UPPER[data[starts]] | (data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    kind[INNER_NAMES, capital & inner] = NAME
    kind[ALL_NAMES, capital] = NAME
    number = _DIGIT[data[starts]]
    kind[INNER_NAMES:, number] = NUMBER
    found = _unit_hashes[np.minimum(np.searchsorted(_unit_hashes, hashes), len(_unit_hashes) - 1)] == hashes
    kind[INNER_NAMES:, found & follows & np.concatenate(([False], number[:-1]))] = UNIT
    return text, kind, hashes


def _searched(count: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which items of ``count`` words are looked for by windows of ``size``, less than the usual ``window``."""
    return (count == size) | (size == SHORTEST) & (count >= window) & (count < FEW_WINDOWS * window)


def _windows(sizes: tuple[int, ...], whole: bool, bits=None):
    """Template windows of each text; ``whole``: of the smaller sizes, only those by which an item is looked for."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in ta.blocks(batch.column(1)):
                text, kinds, hashes = template(block)
                count = np.bincount(text, minlength=len(block))
                for size, form in product(sizes, range(len(kinds))):
                    kind = kinds[form]
                    first, found = ta.windows(np.where(kind == 0, hashes, kind.astype(np.uint64)), text, size)
                    typed = np.concatenate(([0], np.cumsum(kind != 0)))
                    told = 2 * (typed[first + size] - typed[first]) <= size
                    if form == PLAIN:
                        plain = found
                    found = np.where(told, found, plain) ^ np.uint64(size)
                    used = np.ones(len(first), dtype=bool)
                    if whole and size < max(sizes):
                        used &= _searched(count[text[first]], max(sizes), size)
                    if bits is not None:
                        used &= may_hold(bits.value, found)
                    first, found, told = first[used], found[used], told[used]
                    a, b = typed[first], np.where(told, typed[first + size], typed[first])
                    ends = np.concatenate(([0], np.cumsum(b - a)))
                    own = hashes[kind != 0].view(np.int64)[np.repeat(a - ends[:-1], b - a) + np.arange(ends[-1])]
                    start = np.searchsorted(text, text[first])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(np.full(len(first), form, dtype=np.int32)),
                         pa.array(np.full(len(first), size, dtype=np.int32)), pa.array(ids[text[first] + block.first]),
                         pa.array((first - start).astype(np.int32)), pa.array(np.maximum(count[text[first]] - size + 1, 1).astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own))],
                        names=["hash", "form", "size", "id", "at", "n", "slots"])
    return windows


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW, min_share: float = 0.3) -> DataFrame:
    """The benchmark items in each document: ``key``, ``item``, ``share`` and ``verbatim``.

    ``share`` is the part of the item's windows that the document holds in
    the item's order, but for words put in or left out, at least ``min_share``; ``verbatim`` is false if
    numbers, names or units differ. Punctuation and case do not count in verbatim copies. Items of fewer than ``window`` words match as
    a whole; below five words they are too common to tell anything. Null or
    empty texts and rows with a null id match nothing; repeated rows of either
    table give one result. Documents without a leak have no row.
    """
    side = lambda frame, k, t: frame.where(F.col(k).isNotNull() & F.col(t).isNotNull()).select(F.col(k).cast("long"), F.col(t).cast("string"))
    items = side(benchmark, item, item_text).mapInArrow(_windows(tuple(range(SHORTEST, window + 1)), whole=True), _ROWS).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(bitmap_of(items, "hash"))
    # Windows of less than the usual length are looked for only where some item is that short.
    sizes = {window} | {r["size"] for r in side(benchmark, item, item_text).mapInArrow(_lengths(window), "size int").distinct().collect()}
    found = side(docs, key, text).mapInArrow(_windows(tuple(sorted(sizes)), whole=False, bits=bits), _ROWS)
    met = (found.select("hash", "form", "size", F.col("id").alias(key), F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"))
           .join(items.withColumnRenamed("id", item), ["hash", "form", "size"]))
    runs = met.groupBy(key, item, "size", "form", (F.col("doc_at") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("ats"), F.max("n").alias("n"), F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("slots", "doc_slots")))).alias("pairs"))
    # A word put in or left out shifts the rest of the passage, so close shifts are one passage. A reading of the
    # capitals or a shift that fits on its own counts even if the passage as a whole does not; short windows can miss
    # the names that contradict each other, so they need all readings to agree.
    by_shift = Window.partitionBy(key, item, "size").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(by_shift) > (F.col("n") + F.col("size")) / 4
    runs = runs.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("passage", F.sum("apart").over(by_shift))
    none, reading = F.lit(None).cast("int"), F.when((F.col("size") == window) | (F.col("n") == 1), F.col("form")).alias("form")
    levels = F.array_distinct(F.array(F.struct("passage", none.alias("form"), none.alias("shift")), F.struct("passage", reading, none.alias("shift")),
                                      F.struct("passage", reading, "shift")))
    joined = lambda column: F.array_distinct(F.flatten(F.collect_list(column)))
    runs = runs.withColumn("level", F.explode(levels)).groupBy(key, item, "size", "level").agg(
        F.size(joined("ats")).alias("matched"), F.max("n").alias("n"), joined("pairs").alias("pairs"))
    one_to_one = (F.size(F.array_distinct("pairs.slots")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.doc_slots")) == F.size("pairs"))
    same = F.forall("pairs", lambda p: p["slots"] == p["doc_slots"])
    best = F.max(F.struct("share", "verbatim"))
    return (runs.where(one_to_one).select(key, item, (F.col("matched") / F.col("n")).alias("share"), same.alias("verbatim"))
            .where(F.col("share") >= min_share).groupBy(key, item).agg(best.alias("best")).select(key, item, "best.share", "best.verbatim"))


def _lengths(window: int):
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                count = np.bincount(template(block)[0], minlength=len(block))
                yield pa.RecordBatch.from_arrays([pa.array([size for size in range(SHORTEST, window) if _searched(count, window, size).any()], pa.int32())], names=["size"])
    return lengths


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all else stays as it is."""
    return docs.join(find_leaks(docs, benchmark, key, **options).select(key).distinct(), key, "left_anti").select(docs.columns)
