"""Packing of tokenised documents into training sequences of one length.

Every document is cut into full sequences and a rest. The rests are packed
first-fit decreasing, where a tournament tree over the free room of the
sequences finds the first that fits. Documents are dealt to random groups of
bounded size, which are packed on their own, so no task grows with the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.session import new_work_dir

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SEQUENCE = 2048
GROUP_PIECES = 20_000
LEARN_TEXTS = 1000
_PIECES = "start long, length long, ids_crc32 long, doc_tokens long"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = re.compile(rf"([{_LETTERS}]*)([!-&(-/:;=?@\[-`{{}}~]*)\Z")
_WORD_END = b"\0"


def _merge_ranks(tokenizer) -> dict[bytes, int]:
    """The vocabulary as bytes, each word-end mark as a zero byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}  # how byte-level vocabularies write bytes
    mark = tokenizer.model.end_of_word_suffix
    ranks = {}
    for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
        word = token.removesuffix(mark)
        if "\u0100" not in word:  # texts with zero bytes take the other way
            ranks[bytes(as_byte[c] for c in word) + _WORD_END * (word != token)] = rank
    return ranks | {_WORD_END: max(ranks.values()) + 1}


class WordEncoder:
    """Token ids of texts, with each distinct stretch between blanks encoded once.

    It serves lower-casing byte-level tokenizers with word-end marks, which
    drop white space and never join what it separates. Plain words of letters
    and closing punctuation are merged in bulk, all else goes through the
    whole tokenizer.
    """

    def __init__(self, path: str, most_kept: int = 1_000_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ranks = _merge_ranks(self.tokenizer)
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.closes[[rank for word, rank in ranks.items() if word.endswith(_WORD_END)]] = True
        self.most_kept = most_kept
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {"": 0}  # between two blanks, without ids
        self.flat = np.zeros(0, dtype=np.uint32)
        self.offsets = np.zeros(2, dtype=np.int64)

    def _learn(self, new: list[str]) -> None:
        plain, others, joined, pieces = [], [], [], []
        for word in new:
            if m := _PLAIN.match(word):
                letters, rest = m.groups()
                plain.append(word)
                pieces.append((letters != "") + (rest != ""))
                joined.append(f"{letters.lower()}\0{rest}\0" if letters and rest else f"{letters.lower()}{rest}\0")
            else:
                others.append(word)
        ids = np.array(self.merger.encode_ordinary("".join(joined)), dtype=np.uint32)
        ends = (np.flatnonzero(self.closes[ids]) + 1)[np.cumsum(pieces, dtype=np.int64) - 1] if plain else np.zeros(0, dtype=np.int64)
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        more = np.array([i for own in rest for i in own], dtype=np.uint32)
        used = len(self.flat)
        self.flat = np.concatenate((self.flat, ids, more))
        self.offsets = np.concatenate((self.offsets, used + ends, used + len(ids) + np.cumsum([len(own) for own in rest], dtype=np.int64)))
        self.at.update(zip([*plain, *others], range(len(self.at), len(self.at) + len(new))))

    def learn(self, texts: Sequence[str]) -> None:
        """Encode what is new in many texts at once."""
        self._learn_parts({part for text in texts for part in text.replace("\n", " ").split(" ")})

    def _learn_parts(self, found: Iterable[str]) -> None:
        if len(self.at) > self.most_kept:
            self._clear()
        self._learn([part for part in found if part not in self.at])

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts in a row, and how many each text has; null texts have none.

        Each distinct stretch is looked up once, however often the texts hold it.
        """
        parts = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        self._learn_parts(distinct)
        at = np.fromiter(map(self.at.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        codes = coded.indices.to_numpy()
        starts, sizes = self.offsets[at][codes], np.diff(self.offsets)[at][codes]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        edges = parts.offsets.to_numpy()
        return ids, np.diff(ends[edges - edges[0]])

    def __call__(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers, without special tokens added."""
        parts = [p for p in text.replace("\n", " ").split(" ") if p]
        if not parts:
            return np.zeros(0, dtype=np.uint32)
        try:
            at = np.fromiter(map(self.at.__getitem__, parts), dtype=np.int64, count=len(parts))
        except KeyError:
            self.learn([text])
            at = np.fromiter(map(self.at.__getitem__, parts), dtype=np.int64, count=len(parts))
        starts, sizes = self.offsets[at], self.offsets[at + 1] - self.offsets[at]
        before = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class FirstFit:
    """The first bin with enough room, found from the root of a tree that holds the most room below each node."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Place ``size`` and return its bin and the room that bin had."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        room = most[node]
        place = node - self.leaves
        most[node] = room - size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place, room


def pack(lengths: Sequence[int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece of at most ``size``, first-fit decreasing."""
    lengths = np.asarray(lengths)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    full = lengths == size
    bins[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    tree = FirstFit(len(rest), size)
    for piece in rest[np.argsort(-lengths[rest], kind="stable")]:
        place, room = tree.put(int(lengths[piece]))
        bins[piece], offsets[piece] = full.sum() + place, size - room
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                  size: int = SEQUENCE) -> DataFrame:
    """The pieces of at most ``size`` tokens of every document, with the CRC-32 of their little-endian 32-bit ids."""
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer)
        for batch in batches:
            rows, values = [], []
            for i, value in enumerate(batch.column(1)):
                if i % LEARN_TEXTS == 0:
                    encode.learn([t or "" for t in batch.column(1).slice(i, LEARN_TEXTS).to_pylist()])
                ids = np.append(encode(value.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append(i)
                    values.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = np.array(values, dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns.T)],
                                             names=[key, "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(cut, f"`{key}` {kind}, {_PIECES}")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents, each closed by ``end_id``, into sequences of ``size`` tokens.

    Returns a row for each piece: ``key``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. A null or empty text is its end token alone;
    repeated rows and null ids are packed like any other.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "packing")
    cut_documents(docs, tokenizer, end_id, key, text, size).write.parquet(work + "/pieces")
    pieces = spark.read.parquet(work + "/pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    kind = docs.schema[key].dataType.simpleString()

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["start", "ids_crc32"], kind="stable")
        bins, offsets = pack(rows["length"].to_numpy(), size)
        return rows.drop(columns="_group").assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, f"`{key}` {kind}, {_PIECES}, sequence_id long, offset long")
