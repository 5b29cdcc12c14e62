"""Token counts of documents without tokenising the documents.

A byte-level tokenizer splits a text into pre-tokens and encodes each on its
own, so a document's count is the sum over its distinct pre-tokens of how
often each occurs times how many pieces it has. Documents are gathered into
chunks that share a vocabulary. The vocabularies meet in buckets by a hash of
the pre-token, where every distinct one is encoded once, and its number of
pieces goes back to the chunks that hold it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.session import new_work_dir

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: How byte-level vocabularies of this family split text.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_BYTES = 64 << 20
BUCKET_DOCS = 4000  # documents for each bucket of pre-tokens
_BETWEEN = b"\xff"  # never part of UTF-8


def pre_tokens(text: str, pattern: regex.Pattern, special: regex.Pattern | None) -> Counter:
    """How often each pre-token occurs in ``text``; the strings of special tokens stay whole."""
    if special is None or not special.search(text):
        return Counter(pattern.findall(text))
    found: Counter = Counter()
    for k, part in enumerate(special.split(text)):
        found.update([part] if k % 2 else pattern.findall(part))
    return found


def squeeze(values: np.ndarray) -> bytes:
    """Compressed integers, byte by byte of equal weight."""
    wide = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return zstandard.ZstdCompressor(level=3).compress(wide.T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    wide = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(wide.T).view("<u8").ravel().astype(np.int64)


class _Chunk:
    """Documents, their pre-token frequencies, and the vocabulary they share."""

    def __init__(self):
        self.vocabulary: dict[str, int] = {}
        self.keys, self.sizes, self.held = [], [], 0
        self.index, self.count, self.row = array("q"), array("q"), array("q")

    def add(self, key, text: str, found: Counter) -> None:
        self.index.extend([self.vocabulary.setdefault(t, len(self.vocabulary)) for t in found])
        self.count.extend(found.values())
        self.row.extend([len(self.keys)] * len(found))
        self.keys.append(key)
        self.sizes.append(len(text.encode()))
        self.held += self.sizes[-1]

    def close(self, kind: pa.DataType, buckets: int) -> pa.RecordBatch:
        words = [w.encode() for w in self.vocabulary]
        bucket = np.array([zlib.crc32(w) % buckets for w in words], dtype=np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(words), dtype=np.int64)
        place[order] = np.arange(len(words))
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = [(b, _BETWEEN.join(words[i] for i in order[ends[b]:ends[b + 1]])) for b in range(buckets) if ends[b + 1] > ends[b]]
        # One ascending number for each document and pre-token, kept as differences.
        entry = np.array(self.row, dtype=np.int64) * max(1, len(words)) + place[np.array(self.index, dtype=np.int64)]
        by_entry = np.argsort(entry)
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([uuid.uuid4().int >> 65]), "keys": pa.array([pa.array(self.keys, kind)], pa.list_(kind)),
            "n_bytes": pa.array([self.sizes], pa.list_(pa.int64())), "n_words": pa.array([len(words)]),
            "entries": pa.array([squeeze(np.diff(entry[by_entry], prepend=0))], pa.binary()),
            "counts": pa.array([squeeze(np.array(self.count, dtype=np.int64)[by_entry])], pa.binary()),
            "buckets": pa.array([[b for b, _ in parts]], pa.list_(pa.int64())), "words": pa.array([[pack(w) for _, w in parts]], pa.list_(pa.binary()))})


def _chunks(tokenizer: str, chunk_bytes: int, buckets: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        pattern = regex.compile(PRE_TOKEN)
        names = [t.content for t in Tokenizer.from_file(tokenizer).get_added_tokens_decoder().values()]
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(names, key=len, reverse=True))) + ")") if names else None
        chunk, kind = _Chunk(), None
        for batch in batches:
            kind = batch.column(0).type
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                chunk.add(key, text, pre_tokens(text, pattern, special))
                if chunk.held >= chunk_bytes:
                    yield chunk.close(kind, buckets)
                    chunk = _Chunk()
        if chunk.keys:
            yield chunk.close(kind, buckets)
    return chunks


def _count_pieces(tokenizer: str):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(tokenizer)
        held = [zstandard.ZstdDecompressor().decompress(w).split(_BETWEEN) for w in rows["words"]]
        distinct = list({w for words in held for w in words})
        pieces: dict[bytes, int] = {}
        for k in range(0, len(distinct), 10_000):
            part = distinct[k:k + 10_000]
            pieces.update(zip(part, [len(e.ids) for e in model.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)]))
        return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "pieces": [squeeze(np.array([pieces[w] for w in words])) for words in held]})
    return count


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 1024,
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every text.

    ``tokenizer`` is the file of a byte-level tokenizer that splits by
    ``PRE_TOKEN``. Null and empty texts have no tokens; repeated rows and null
    keys are counted like any other.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "token-counts")
    kind = docs.schema[key].dataType.simpleString()
    buckets = docs.count() // BUCKET_DOCS + 1
    docs.select(key, F.col(text).cast("string")).mapInArrow(
        _chunks(tokenizer, chunk_bytes, buckets),
        f"chunk long, keys array<{kind}>, n_bytes array<long>, n_words long, entries binary, counts binary, buckets array<long>, words array<binary>",
    ).write.parquet(work + "/chunks")
    chunks = spark.read.parquet(work + "/chunks")
    words = chunks.select("chunk", F.explode(F.arrays_zip("buckets", "words")).alias("w")).select("chunk", F.col("w.buckets").alias("bucket"), "w.words")
    pieces = words.groupBy("bucket").applyInPandas(_count_pieces(tokenizer), "chunk long, bucket long, pieces binary")

    def add_up(chunk: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        entry, n = np.cumsum(unsqueeze(row["entries"])), unsqueeze(row["counts"])
        each = np.concatenate([np.zeros(0, dtype=np.int64), *map(unsqueeze, counted.sort_values("bucket")["pieces"])])
        tokens = np.bincount(entry // max(1, row["n_words"]), n * each[entry % max(1, row["n_words"])] if len(entry) else None,
                             minlength=len(row["keys_"])).astype(np.int64)
        return pd.DataFrame({key: row["keys_"], "n_bytes": row["n_bytes"], "n_tokens": tokens, "over_limit": tokens > limit})

    frequencies = chunks.select("chunk", F.col("keys").alias("keys_"), "n_bytes", "n_words", "entries", "counts")
    return frequencies.groupBy("chunk").cogroup(pieces.groupBy("chunk")).applyInPandas(
        add_up, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
