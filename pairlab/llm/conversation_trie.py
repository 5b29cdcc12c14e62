"""The tree of all beginnings that conversations share.

Every distinct sequence of first turns is a node. Conversations are sorted by
the digests of their turns and cut into shards; a shard is one tree in balanced
parentheses, and subtree totals are differences of running sums between a
node's parentheses. Nodes on the edge between two shards are in both, and
their parts are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlab.llm.parentheses import Parentheses
from pairlab.session import checkpoint_root, materialize

SHARD_TURNS = 200_000
_DIGEST = 32  # hex digits a turn takes in a path
_IDS = 1 << 20  # conversation ids of a shared node travel in texts of about this many characters
_NODE = "node string, parent string, shard long, part int, ids string"
_TOTALS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _paths(turns: DataFrame, conversations: DataFrame | None, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: the joined digests of its turns, and the code points of each text."""
    role_, text_ = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat_ws(":", F.length(role_), role_, text_).cast("binary"))
    rows = turns.select(F.col(key).cast("long").alias("id"), F.struct(
        F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), digest.alias("digest"), F.length(text_).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("id")), allowMissingColumns=True)
    ordered = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("id", F.array_join("turns.digest", "").alias("path"), F.col("turns.size").alias("sizes"))


def _shared_turns(a: str, b: str) -> int:
    n = 0
    while (turn := a[n * _DIGEST:(n + 1) * _DIGEST]) and turn == b[n * _DIGEST:(n + 1) * _DIGEST]:
        n += 1
    return n


def _edges(sorted_paths: DataFrame) -> DataFrame:
    """How many turns the first and last path of each partition share with the neighbouring partition; -1 without one."""
    sides = sorted_paths.groupBy("partition").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_place = Window.orderBy("partition")  # one row per partition

    def shared(a, b):
        turns = F.floor(F.least(F.length(a), F.length(b)) / _DIGEST).cast("int")
        same = F.transform(F.sequence(F.lit(0), turns), lambda k: (k < turns) & (
            F.substring(a, k * _DIGEST + 1, F.lit(_DIGEST)) == F.substring(b, k * _DIGEST + 1, F.lit(_DIGEST))))
        return F.when(b.isNull(), F.lit(-1)).otherwise(F.array_position(same, False).cast("int") - 1)

    sides = sides.select("partition", "first", "last", F.lag("last").over(by_place).alias("before"), F.lead("first").over(by_place).alias("after"))
    return sides.select("partition", shared(F.col("first"), F.col("before")).alias("before"), shared(F.col("last"), F.col("after")).alias("after"))


_SCHEMA = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}[c.split()[1]])
                     for c in f"{_NODE}, {_TOTALS}".split(", ")])


def shard_nodes(ids: list[int], paths: list[str], sizes: list[list[int]], shard: int, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, a stretch of conversations sorted by path and id.

    ``before`` and ``after`` say how many turns its first and last path share
    with the shards beside it (-1: there is none). Nodes among these have
    their path as ``node``, so that their parts can be merged; a node right
    below one of them has that path as ``parent``.
    """
    depth, chars, parent, ends, stack, last = [0], [0], [-1], [], [0], ""
    for path, own in zip(paths, sizes):
        if path != last:
            del stack[_shared_turns(last, path) + 1:]
            for d in range(len(stack), len(own) + 1):
                parent.append(stack[-1])
                stack.append(len(depth))
                depth.append(d)
                chars.append(own[d - 1])
            last = path
        ends.append(stack[-1])
    depth, chars, parent, ends = (np.array(x, dtype=np.int64) for x in (depth, chars, parent, ends))
    n = len(depth)
    new = np.arange(n) > before  # the first path comes first in preorder

    tree = Parentheses(depth)
    close = tree.find_close()
    end = np.searchsorted(tree.opens, close)

    def total(values: np.ndarray) -> np.ndarray:
        running = np.concatenate(([0], np.cumsum(values)))
        return running[end] - running[:-1]

    members, leaves = total(np.bincount(ends, minlength=n)), tree.leaves_before()
    n_leaves = leaves[close] - leaves[tree.opens]
    if after == depth[stack[-1]]:
        n_leaves[stack] -= 1  # the last node goes on in the next shard and is counted there
    children = np.bincount(parent[1:][new[1:]], minlength=n)

    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, ends, np.array(ids, dtype=np.int64))
    by_depth = np.argsort(-depth[1:], kind="stable") + 1
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.minimum.at(least, parent[level], least[level])

    names = {k: paths[0][:k * _DIGEST] for k in range(before + 1)} | {k: last[:depth[k] * _DIGEST] for k in stack[:after + 1]}
    texts, at = [""] * n, 0
    for k, count in enumerate(np.bincount(ends, minlength=n).tolist()):  # a path comes right before those that go on from it
        texts[k] = ",".join(map(str, ids[at:at + count])) if count else ""
        at += count
    yield pa.RecordBatch.from_arrays([
        pa.array([names.get(k) for k in range(n)], pa.string()), pa.array([names.get(k) for k in parent.tolist()], pa.string()),
        pa.array(np.full(n, shard)), pa.array(np.zeros(n, dtype=np.int32)),
        pa.array([texts[k][:_IDS] if k in names else None for k in range(n)], pa.string()),
        pa.array(least), pa.array(depth), pa.array(least[parent], mask=parent < 0), pa.array(members), pa.array(children), pa.array(n_leaves),
        pa.array(total(chars * (members - new))),
        pa.array([None if k in names else hashlib.sha256(t.encode()).hexdigest() for k, t in enumerate(texts)], pa.string())], schema=_SCHEMA)
    for k, name in names.items():
        pieces = [{"node": name, "shard": shard, "part": at // _IDS, "ids": texts[k][at:at + _IDS]} for at in range(_IDS, len(texts[k]), _IDS)]
        if pieces:
            yield pa.RecordBatch.from_pylist(pieces, schema=_SCHEMA)


def _shards(most: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, paths, sizes, turns, number, before, after = [], [], [], 0, 0, -1, -1
        for batch in batches:
            for id_, path, own, partition, first, last in zip(*(c.to_pylist() for c in batch.columns)):
                if number == 0 and not ids:
                    before, after, number = first, last, partition << 32
                if turns > most:
                    shared = _shared_turns(paths[-1], path)
                    yield from shard_nodes(ids, paths, sizes, number, before, shared)
                    ids, paths, sizes, turns, number, before = [], [], [], 0, number + 1, shared
                ids.append(id_)
                paths.append(path)
                sizes.append(own)
                turns += len(own) + 1
        if ids:
            yield from shard_nodes(ids, paths, sizes, number, before, after)
    return shards


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node; rows are sorted by node, shard and part."""
    sums, now, digest, empty = ("n_convs", "n_children", "n_leaves", "saved_tokens"), None, None, True

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([now | {"ids": None, "ends_sha256": digest.hexdigest()}], schema=_SCHEMA)

    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["node"] != now["node"]:
                if now is not None:
                    yield done()
                now, digest, empty = row, hashlib.sha256(), True
            elif row["part"] == 0:
                now |= {c: now[c] + row[c] for c in sums} | {"conv_id": min(now["conv_id"], row["conv_id"])}
            if row["ids"]:
                digest.update((("," if row["part"] == 0 and not empty else "") + row["ids"]).encode())
                empty = False
    if now is not None:
        yield done()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    Turns are ordered by ``turn``, null first; equal ones by a digest of role
    and text. A null role or text is an empty one. ``conversations`` may list
    further ids, whose conversations have no turns. Rows with a null id are
    left out, repeated rows are turns of their own, and without any
    conversation the result is empty.

    Columns: conv_id (the smallest member), depth, parent_conv_id (the
    parent's conv_id; null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (code points that
    need not be stored or computed again, over the subtree) and ends_sha256
    (digest of the ids, in ascending order, of the conversations that end there).
    """
    checkpoint_root(turns.sparkSession)
    paths = _paths(turns, conversations, key, turn, role, text).where("id is not null")
    # Stored, so that both readers below see the same partitions.
    ordered = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").checkpoint().withColumn("partition", F.spark_partition_id().cast("long"))
    shards = ordered.join(F.broadcast(_edges(ordered)), "partition").select("id", "path", "sizes", "partition", "before", "after")
    nodes = materialize(shards.mapInArrow(_shards(shard_turns), f"{_NODE}, {_TOTALS}"), "conversation-nodes")

    merged = nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "shard", "part").mapInArrow(_merge, f"{_NODE}, {_TOTALS}")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_id"))
    every = nodes.where("node is null").unionByName(merged)
    return every.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id")).select(
        *(c.split()[0] for c in _TOTALS.split(", ")))
