"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their key: the line without white
space at its ends, in ASCII lower case. The hashes are dealt out by ranges of
(hash, document), so a line that very many documents hold spreads over several
tasks, and each task streams its part in order. Texts never leave their
documents: what comes back per document is a compressed bitmap of the lines
to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm import text_arrays as ta
from pairlab.session import new_work_dir

_high, _low = ta.SpanHash(1, lower=True), ta.SpanHash(2, lower=True)
_LINES = "hi long, lo long, id long, print long, line int"
_FOUND = f"{_LINES}, docs long, state int"
DROP, OPEN, EDGE = 0, 1, 2  # a line to drop; one whose key goes on in other tasks; what a task knows of such a key


def line_keys(block: ta.Block, min_chars: int) -> tuple[np.ndarray, ...]:
    """Text number, line number and both key hashes of the lines whose key has at least ``min_chars`` code points."""
    text, starts, ends = ta.lines(block)
    full = np.flatnonzero(~ta.IS_SPACE[block.data])
    a, b = np.searchsorted(full, starts), np.searchsorted(full, ends)
    chars = np.concatenate(([0], np.cumsum(~ta.IS_CONTINUATION[block.data])))
    first_line = np.searchsorted(text, np.arange(len(block)))
    some = np.flatnonzero(b > a)
    starts, ends = full[a[some]], full[b[some] - 1] + 1
    long = chars[ends] - chars[starts] >= min_chars
    some, starts, ends = some[long], starts[long], ends[long]
    at = text[some]
    return at, some - first_line[at], _high(block.data, starts, ends), _low(block.data, starts, ends)


def _emit_lines(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            for block in ta.blocks(batch.column(1)):
                text, line, hi, lo = line_keys(block, min_chars)
                text = text + block.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (hi.view(np.int64), lo.view(np.int64), ids[text], prints[text], line.astype(np.int32))],
                    names=["hi", "lo", "id", "print", "line"])
    return emit


def _judge(rows: dict[str, np.ndarray], min_docs: int, edges: tuple[bool, bool]) -> pa.RecordBatch | None:
    """Decide sorted rows of whole keys; ``edges``: whether the first and the last key may go on in other tasks."""
    hi, lo, ids = rows["hi"], rows["lo"], rows["id"]
    if not len(hi):
        return None
    new_key = np.concatenate(([True], (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])))
    key = np.cumsum(new_key) - 1
    docs = np.bincount(key, new_key | np.concatenate(([True], ids[1:] != ids[:-1]))).astype(np.int64)
    first = np.flatnonzero(new_key)
    is_open = np.zeros(len(first), dtype=bool)
    is_open[0] |= edges[0]
    is_open[-1] |= edges[1]
    state = np.where(is_open[key], OPEN, DROP)
    told = np.flatnonzero(is_open[key] | (docs[key] >= min_docs) & (ids != ids[first][key]))
    ends = first[is_open]
    at = np.concatenate((told, ends))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[c][at]) for c in ("hi", "lo", "id", "print", "line")]
        + [pa.array(docs[key[at]]), pa.array(np.concatenate((state[told], np.full(len(ends), EDGE))).astype(np.int32))],
        names=["hi", "lo", "id", "print", "line", "docs", "state"])


def _stream(min_docs: int):
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for batch in batches:
            rows = {c: batch.column(c).to_numpy() for c in ("hi", "lo", "id", "print", "line")}
            if held is not None:
                rows = {c: np.concatenate((held[c], rows[c])) for c in rows}
            if not len(rows["hi"]):
                continue
            last = np.flatnonzero((rows["hi"] != rows["hi"][-1]) | (rows["lo"] != rows["lo"][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last key may go on in the next batch
            if cut:
                yield _judge({c: x[:cut] for c, x in rows.items()}, min_docs, (first, False))
                first = False
            held = {c: x[cut:] for c, x in rows.items()}
        if held is not None and len(held["hi"]):
            yield _judge(held, min_docs, (first, True))
    return stream


def bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bit for each line, in whole bytes up to the last dropped one, 0 for the dropped."""
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, dtype=np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def _bitmaps(dropped: pd.Series) -> pd.Series:
    return dropped.map(bitmap)


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """A row (``id``, ``print``, ``bitmap``) for each text that loses lines.

    A key of at least ``min_chars`` code points that ``min_docs`` or more
    documents hold loses all its lines but those in the largest document id.
    ``print`` is the text's ``xxhash64``, which tells repeated ids apart. Bit i
    of the decompressed ``bitmap`` is 1 if line i stays; lines beyond its end
    stay. Rows with a null id neither lose lines nor count.
    """
    work = new_work_dir(docs.sparkSession, "lines")
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("print"))
    rows.mapInArrow(_emit_lines(min_chars), _LINES).write.parquet(f"{work}/keys")
    dealt = docs.sparkSession.read.parquet(f"{work}/keys").repartitionByRange("hi", "lo", F.desc("id"))
    ordered = dealt.sortWithinPartitions("hi", "lo", F.desc("id"), "print", "line")
    ordered.mapInArrow(_stream(min_docs), _FOUND).write.parquet(f"{work}/found")
    found = docs.sparkSession.read.parquet(f"{work}/found")
    # At most two keys of each task are open, so this table has a bound.
    ends = (found.where(F.col("state") == EDGE).groupBy("hi", "lo")
            .agg(F.sum("docs").alias("all_docs"), F.max("id").alias("last_id")).where(F.col("all_docs") >= min_docs))
    shared = found.where(F.col("state") == OPEN).join(F.broadcast(ends), ["hi", "lo"]).where(F.col("id") != F.col("last_id"))
    dropped = found.where(F.col("state") == DROP).select("id", "print", "line").unionByName(shared.select("id", "print", "line"))
    packed = F.pandas_udf(_bitmaps, "binary")
    return dropped.groupBy("id", "print").agg(F.collect_set("line").alias("lines")).select("id", "print", packed("lines").alias("bitmap"))


def kept_lines(text: str, bitmap: bytes | None) -> tuple[list[str], int]:
    """The lines of ``text`` that stay, and how many go."""
    lines = text.split("\n")
    if bitmap is None:
        return lines, 0
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8)).astype(bool)[:len(lines)]
    head = [line for line, stays in zip(lines, keep) if stays]
    return head + lines[len(keep):], int(len(keep) - keep.sum())


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with ``text`` cut down to the lines that stay, and the counts ``n_lines`` and ``n_dropped``.

    A null text becomes an empty one. Other columns stay as they are; repeated
    rows stay, and all copies of a row lose the same lines. Columns that
    already have one of the two new names are replaced.
    """
    marks = keep_bitmaps(docs, key, text, min_docs, min_chars)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    packed = docs.select(F.struct(*names).alias("row"), F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("print"))
    joined = packed.join(marks, ["id", "print"], "left").select("row.*", F.col("bitmap").alias("_bitmap"))
    at = names.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for value, bitmap in zip(batch.column(at), batch.column(len(names))):
                lines, gone = kept_lines(value.as_py() or "", bitmap.as_py())
                texts.append("\n".join(lines))
                n_lines.append(len(lines) + gone)
                n_dropped.append(gone)
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             names=[*names, "n_lines", "n_dropped"])

    schema = docs.select(*[F.col(c).cast("string").alias(c) if c == text else c for c in names],
                         F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    for field in schema:
        field.nullable = True
    return joined.mapInArrow(cut, schema)
