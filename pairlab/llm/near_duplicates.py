"""Near-duplicate documents by sketches of their word shingles.

A document's set holds its distinct five-word shingles. Its sketch has 256
registers; each keeps the minimum of one hash over the set, truncated to
exponentially spaced steps. Equal registers are likelier the more two sets
share, so documents that agree on a band of registers become candidates; the
likelihood of all registers together rules out most chance ones, and the full
sets decide. Documents with equal sets are one class and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.llm import text_arrays as ta
from pairlab.llm.bit_filter import bitmap_of, may_hold
from pairlab.llm.components import components
from pairlab.session import new_work_dir

SHINGLE, PERCENT = 5, 75
REGISTERS, BANDS, BAND = 256, 32, 4
BASE = 1.1
LEADERS = 4  # likeliest leaders that a document is compared with at first
DOUBT = 9.0  # candidates go if the threshold is less likely than the best fit by a factor of e**9

_hash = ta.SpanHash(3, lower=True)
_factors = (np.random.PCG64(77).random_raw(REGISTERS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SKETCH = "id long, n_shingles long, set_hi long, set_lo long, registers binary"


def shingle_sets(block: ta.Block, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    text, starts, ends = ta.words(block)
    hashes = _hash(block.data, starts, ends)
    count = np.bincount(text, minlength=len(block))
    first, full = ta.windows(hashes, text, size)
    bounds = np.searchsorted(text[first], np.arange(len(block) + 1))
    at = np.concatenate(([0], np.cumsum(count)))
    for i, n in enumerate(count):
        if n >= size:
            yield np.unique(full[bounds[i]:bounds[i + 1]])
        elif n:
            own = hashes[at[i]:at[i + 1]]
            yield ta.windows(own, np.zeros(n, dtype=np.int64), int(n))[1] ^ np.uint64(n)
        else:
            yield np.zeros(0, dtype=np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Step number of the minimum of each hash over a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (short[k:k + 2048, None] * _factors).min(axis=0), out=least)
    return np.floor(np.log((2.0 ** 32) / (least + 1.0)) / np.log(BASE)).astype(np.uint8)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in ta.blocks(batch.column(1)):
            n, hi, lo, sketch = [], [], [], []
            for found in shingle_sets(block):
                n.append(len(found))
                hi.append(ta.mix(found).sum(dtype=np.uint64))
                lo.append(ta.mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                sketch.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(n, pa.int64()), *(pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (hi, lo)),
                 pa.array(sketch, pa.binary())], names=["id", "n_shingles", "set_hi", "set_lo", "registers"])


def fit(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest similarity of each pair of sketches, and by how much (log) ``percent`` or more is less likely.

    ``a`` and ``b`` have a row of registers for each pair. How many registers
    are greater, smaller and equal follows a multinomial whose probabilities
    depend on the similarity and the known set sizes.
    """
    grid = np.linspace(0.0, 1.0, 101)
    share = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)  # sets of these sizes cannot be more alike
    j = np.minimum(grid, most)

    def greater(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = greater(share - (1 - share) * j), greater(1 - share - share * j)
    logs = [np.log(np.maximum(p, 1e-9)) for p in (up, down, 1 - up - down)]
    counts = [(x(a, b)).sum(axis=1)[:, None] for x in (np.greater, np.less, np.equal)]
    total = sum(c * p for c, p in zip(counts, logs))
    best = total.argmax(axis=1)
    return grid[best], total.max(axis=1) - total[:, grid >= percent / 100 - 1e-9].max(axis=1)


def _likely(percent: int):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS) for c in ("regs_a", "regs_b"))
            best, doubt = fit(a, b, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
            out = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(best)], names=["a", "b", "alike"])
            yield out.filter(pa.array(doubt <= DOUBT))
    return likely


def likely_pairs(pairs: DataFrame, classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches leave a similarity of ``percent`` possible, with the likeliest one."""
    side = lambda x: classes.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"regs_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely(percent), "a long, b long, alike double")


def sets_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``shingles`` of each text in ``docs`` (``id``, ``text``) whose id is in ``wanted`` (``id``)."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select(F.xxhash64("id").alias("h")), "h"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits.value, batch.column(2).to_numpy().view(np.uint64))))
            for block in ta.blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array([s.view(np.int64) for s in shingle_sets(block)], pa.list_(pa.int64()))],
                    names=["id", "shingles"])

    found = docs.where("id is not null").select("id", "text", F.xxhash64("id").alias("h")).mapInArrow(sets, "id long, shingles array<long>")
    return found.join(wanted.distinct(), "id", "left_semi")


def linked_pairs(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are at least ``percent`` alike."""
    found = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs)
    side = lambda x: found.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b") - both).alias("any"))
            .where(F.col("both") * 100 >= F.col("any") * percent).select("a", "b"))


def _across(percent: int):
    """Links between the ``apart`` texts of a block and its other texts: one for each component that a text reaches."""
    def across(rows: pd.DataFrame) -> pd.DataFrame:
        apart, rest = rows[rows["apart"]], rows[~rows["apart"]]
        links = []
        if len(apart) and len(rest):
            sizes = rest["shingles"].map(len).to_numpy()
            owner = np.repeat(np.arange(len(rest)), sizes)
            shingles = np.concatenate(rest["shingles"].to_list())
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            ids, parts = rest["id"].to_numpy(), rest["component"].to_numpy()
            for x, part, own in zip(apart["id"], apart["component"], apart["shingles"]):
                low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
                span = high - low
                hits = owner[np.repeat(low - np.cumsum(span) + span, span) + np.arange(span.sum())]
                both = np.bincount(hits, minlength=len(rest))
                near = np.flatnonzero((both * 100 >= (sizes + len(own) - both) * percent) & (parts != part))
                links += [(x, ids[near[i]]) for i in np.unique(parts[near], return_index=True)[1]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return across


def links_across(members: DataFrame, groups: DataFrame, docs: DataFrame, work: str, percent: int = PERCENT, size: int = 1000) -> DataFrame:
    """Links between components that share a bucket.

    Every text outside the largest component of one of its buckets is held
    against all texts of that component and against the others outside it.
    Both sides are cut into blocks of about ``size`` texts.
    """
    grouped = members.where("n > 2").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mains = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
             .where("parts > 1").select("bucket", F.col("top.component").alias("main")))
    grouped.join(mains, "bucket").where("component != main").select("main", "id", "component").distinct().write.parquet(f"{work}/apart")
    apart = docs.sparkSession.read.parquet(f"{work}/apart")  # read several times below
    sizes = apart.groupBy("main").agg(F.count("*").alias("n_apart")).join(
        groups.groupBy(F.col("component").alias("main")).agg(F.count("*").alias("n_main")), "main", "left").select(
        "main", F.ceil(F.col("n_apart") / size).alias("rows"), F.ceil((F.col("n_apart") + F.coalesce("n_main", F.lit(1))) / size).alias("columns"))
    own = sizes.select("main", F.col("main").alias("id"), F.col("main").alias("component"))
    rest = (own.unionByName(groups.select(F.col("component").alias("main"), F.col("node").alias("id"), "component").join(sizes.select("main"), "main", "left_semi"))
            .unionByName(apart).distinct())

    def dealt(frame: DataFrame, one: str, every: str, is_apart: bool) -> DataFrame:
        return frame.join(sizes, "main").select(
            "main", "id", "component", F.lit(is_apart).alias("apart"), F.pmod(F.xxhash64("id"), one).alias(one),
            F.explode(F.sequence(F.lit(0), F.col(every) - 1)).alias(every))

    sides = dealt(apart, "rows", "columns", True).unionByName(dealt(rest, "columns", "rows", False))
    return (sides.join(sets_of(rest.select("id"), docs), "id").groupBy("main", "rows", "columns")
            .applyInPandas(_across(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The group of near duplicates of every document.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (the document is that
    smallest one). Texts without words have no shingles and stay alone.
    Rows with a null id take the group of their text and are kept only if no
    document with an id has the same set. Ids should be unique; repeated rows
    get the same answer.

    Within a bucket of candidates each document is first compared with a
    leader only. Where that leaves several components in a bucket, the smaller
    ones are held against all of the largest. So groups of thousands of copies
    need few comparisons, and no link between components is passed over.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH), "sketches")
    classes = stored(sketches.where("n_shingles > 0 and id is not null").groupBy("set_hi", "set_lo").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "classes")

    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda k: F.xxhash64(k, F.col("registers").substr(k * BAND + 1, F.lit(BAND))))
    banded = classes.select("id", F.explode(keys).alias("bucket"))
    # Another order of ids in each bucket, so that a document meets different leaders.
    order = F.col("id").bitwiseXOR(F.col("bucket"))
    shared = banded.groupBy("bucket").agg(F.min(order).alias("least"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "bucket").select("bucket", "n", "id", F.col("least").bitwiseXOR(F.col("bucket")).alias("leader")), "members")

    stars = members.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("alike"), "b"))
    likely = stored(likely_pairs(stars, classes, percent).select("a", "b", rank.alias("rank")), "likely")
    links = stored(linked_pairs(likely.where(F.col("rank") <= LEADERS), texts, percent), "links")
    groups = stored(components(links), "groups")

    # What the first comparisons left open: less likely leaders, and texts that never met.
    of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}"))
    later = likely.where(F.col("rank") > LEADERS).join(of("a"), "a", "left").join(of("b"), "b", "left").where(
        F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    more = stored(linked_pairs(later, texts, percent).unionByName(links_across(members, groups, texts, work, percent)), "more-links")
    if not more.isEmpty():  # the groups so far stand for the links that made them
        groups = stored(components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)), "all-groups")

    found = classes.select("set_hi", "set_lo", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_hi", "set_lo", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return sketches.drop("registers").join(found, ["set_hi", "set_lo"], "left").select(
        F.col("id").alias(key), "n_shingles", own.alias("component_id"), F.coalesce(F.col("id") == own, own.isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    gone = near_duplicates(docs, key, text, percent).where("not kept").select(key)
    return docs.join(gone, key, "left_anti").select(docs.columns)
