"""Near duplicates by 64-bit fingerprints that differ in a few bits only.

A fingerprint has a bit set where more than half of the hashes of a text's
four-word shingles have it. Fingerprints are copied to every anchor of a
covering code that lies near enough (see ``covering_codes``); any two that may
be linked meet at one anchor at least and are compared there. What leaves an
anchor is a spanning forest of its links, so thousands of near copies yield
thousands of rows, not millions of pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm.components import components
from pairlab.llm.covering_codes import anchors
from pairlab.session import new_work_dir

SHINGLE, BITS, SEED = 4, 4, 42
CROWD = 4096  # fingerprints of one anchor that a task compares on its own; larger anchors are cut into blocks
SALTS = 32  # parts into which the documents of one fingerprint are dealt when they get their group
_PIECE = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, about a megabyte at a time."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _PIECE)
        end = space.start() if space else len(text)
        yield text[at:end].lower().split()
        at = end


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every ``size`` neighbouring words, joined by a space."""
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    spans = map(slice, starts, (end - 1 for end in starts[size:]))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64, len(words) - size + 1)


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """The fingerprint of a UTF-8 text; 0 if it has no words, one hash of all words if they are fewer than ``size``."""
    ones, total, held = np.zeros(64, dtype=np.int64), 0, []
    for words in _pieces(text):
        held += words
        if len(held) >= size:
            found = _hashes(held, size)
            bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int32)
            total += len(found)
            held = held[len(held) - size + 1:]
    if not total:
        return int(_hashes(held, len(held))[0]) if held else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "print"])


def _copies(bits: int):
    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for at in range(0, len(prints), 500):  # short arrays stay in the processor's cache
                own = prints[at:at + 500]
                row, anchor = anchors(own.view(np.uint64), (bits + 1) // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(own[row])], names=["anchor", "print"])
    return copies


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def forest(prints: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what links of at most ``bits`` differing bits hold together.

    Each fingerprint is compared only with those that nothing has reached
    before, so a crowd of near copies takes few comparisons.
    """
    a, b, rest = [], [], prints
    while len(rest):
        wave, rest = rest[:1], rest[1:]
        while len(wave) and len(rest):
            near = _differing(rest, wave[0]) <= bits
            a.append(np.full(near.sum(), wave[0]))
            b.append(rest[near])
            wave, rest = np.concatenate((wave[1:], rest[near])), rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _compare(bits: int, crowd: int):
    """Links within each anchor of rows sorted by anchor; an anchor of more than ``crowd`` rows is passed on as it is."""
    def links(anchor: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1], [True])))
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]  # most anchors that are shared at all are shared by two
        near = pairs[_differing(prints[pairs], prints[pairs + 1]) <= bits]
        found = [(prints[near], prints[near + 1])]
        found += [forest(prints[s:s + n], bits) for s, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]) if n <= crowd]
        a, b = (np.concatenate(x) for x in zip(*found))
        a, b = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1) if len(a) else (a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], names=["a", "b", "crowded"])
        for s, n in zip(starts[:-1][sizes > crowd], sizes[sizes > crowd]):
            yield passed_on(anchor[s:s + n], prints[s:s + n])

    def passed_on(anchor: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(prints), pa.array(prints), pa.array(anchor)], names=["a", "b", "crowded"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)), None
        for batch in batches:
            anchor, prints = (np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns))
            if crowded is not None:
                more = int(np.searchsorted(anchor, crowded, side="right"))
                yield passed_on(anchor[:more], prints[:more])
                anchor, prints = anchor[more:], prints[more:]
            if not len(anchor):
                held = anchor, prints
                continue
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if last:
                yield from links(anchor[:last], prints[:last])
            held, crowded = (anchor[last:], prints[last:]), None
            if len(held[0]) > crowd:
                yield passed_on(*held)
                held, crowded = (anchor[:0], prints[:0]), anchor[-1]
        if len(held[0]):
            yield from links(*held)
    return compare


def _block_links(bits: int):
    def block_links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = forest(rows["print"].to_numpy(), bits)
        return pd.DataFrame({"a": a, "b": b})
    return block_links


def linked_prints(prints: DataFrame, bits: int = BITS, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints (long ``print``) with at most ``bits`` differing bits.

    They need not hold every such pair, but lead from each fingerprint to all
    that chains of such pairs reach. An anchor with more than ``crowd``
    fingerprints is cut into blocks, and each pair of blocks is one group.
    """
    spark, path = prints.sparkSession, f"{new_work_dir(prints.sparkSession, 'anchors')}/links"
    copies = prints.select("print").mapInArrow(_copies(bits), "anchor long, print long")
    (copies.repartition("anchor").sortWithinPartitions("anchor")
     .mapInArrow(_compare(bits, crowd), "a long, b long, crowded long").write.parquet(path))
    found = spark.read.parquet(path)
    rows = found.where("crowded is not null").select(F.col("crowded").alias("anchor"), F.col("a").alias("print"))
    blocks = rows.groupBy("anchor").agg(F.ceil(F.count("*") * 2 / crowd).alias("blocks"))
    own = F.pmod(F.xxhash64("print"), "blocks")
    dealt = rows.join(blocks, "anchor").select("anchor", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    in_blocks = dealt.groupBy("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInPandas(
        _block_links(bits), "a long, b long")
    return found.where("crowded is null").select("a", "b").unionByName(in_blocks)


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = BITS) -> DataFrame:
    """The fingerprint of every document and its group of linked ones.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of at most ``bits`` differing bits reach. Null and
    empty texts have the fingerprint zero and are linked like any other. A row
    with a null id gets the group of its fingerprint, null if that has no id.
    Repeated rows get the same answer; other columns are ignored.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    texts.mapInArrow(_fingerprints, "id long, print long").write.parquet(f"{work}/prints")
    prints = spark.read.parquet(f"{work}/prints")
    prints.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("n")).write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")

    groups = components(linked_prints(classes, bits)).withColumnRenamed("node", "print")
    named = classes.join(groups, "print", "left").select("print", "n", "least", F.coalesce("component", "print").alias("component"))
    smallest = named.where("component != print or n > 1").select("component").distinct()
    smallest = named.join(smallest, "component", "left_semi").groupBy("component").agg(F.min("least").alias("component_id"))
    # Single fingerprints keep their own id; the documents of a common one are dealt over several tasks.
    shared = named.join(smallest, "component").select("print", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = prints.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(shared, ["print", "salt"], "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"))
