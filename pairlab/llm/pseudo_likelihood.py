"""Masked pseudo-likelihood of documents.

A small network looks at the two tokens on either side of a gap and predicts
the missing one. A document's score is the sum of the logarithms of these
probabilities over all its tokens.

Tokens are the pieces of a given vocabulary. To keep the sum over the whole
vocabulary cheap, the network first predicts a class of tokens of like
frequency and then the token among those of its class; the probabilities of
all tokens still add up to one.

Texts are encoded once and stored in slices. In each round every core trains
the network on a slice of its own, and what the slices changed is averaged, so
a larger corpus takes more rounds or more cores, and every text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlab.llm.packing import LEARN_TEXTS, WordEncoder
from pairlab.session import new_work_dir

NEAR = 2  # tokens seen on either side
WIDTH = 24  # of embeddings and of the hidden layer
MOST_IN_CLASS = 1024
BATCH, RATE = 8192, 0.1
SLICE_TOKENS = 2_000_000
STEEPEST = 60.0  # exponentials of 32-bit numbers are safe up to here
_BLOCK_ROWS = 4096
_OFFSETS = [k for k in range(2 * NEAR + 1) if k != NEAR]


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of all texts in slices of whole documents, stored in the shared work folder.

    ``tokenizer`` is the file of a tokenizer that ``WordEncoder`` serves. Null texts count as empty.
    """
    spark = docs.sparkSession
    texts = docs.select(key, F.col(text).cast("string").alias("_text"))
    kind = docs.schema[key].dataType.simpleString()
    chars = texts.agg(F.sum(F.length("_text"))).first()[0] or 0
    rounds = chars // (4 * SLICE_TOKENS * spark.sparkContext.defaultParallelism) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = WordEncoder(tokenizer), TaskContext.get().partitionId()
        keys, ids, sizes, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            flat, counts = np.concatenate(ids).astype(np.int32), np.concatenate(sizes)
            return pa.RecordBatch.from_arrays(
                [pa.array([number % rounds], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.concat_arrays(keys)),
                 pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.array(counts)), pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), pa.array(flat))],
                names=["round", "keys", "sizes", "ids"])

        for batch in batches:
            for first in range(0, len(batch), LEARN_TEXTS):
                found, lengths = encoder.encode_all(batch.column(1).slice(first, LEARN_TEXTS))
                ends, done = np.append(0, np.cumsum(lengths)), 0
                while done < len(lengths):
                    # A slice closes with the text that fills it.
                    upto = min(int(np.searchsorted(ends, ends[done] + SLICE_TOKENS - held)), len(lengths))
                    keys.append(batch.column(0).slice(first + done, upto - done))
                    ids.append(found[ends[done]:ends[upto]])
                    sizes.append(lengths[done:upto])
                    held, done = held + len(ids[-1]), upto
                    if held >= SLICE_TOKENS:
                        yield close()
                        keys, ids, sizes, held, number = [], [], [], 0, number + 1
        if keys:
            yield close()

    work = new_work_dir(spark, "pseudo-likelihood")
    schema = f"round int, keys array<{kind}>, sizes array<long>, ids array<int>"
    texts.mapInArrow(cut, schema).write.partitionBy("round").parquet(work + "/tokens")
    return spark.read.schema(schema).parquet(work + "/tokens")


def token_totals(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each token occurs; every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=vocabulary)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["token", "n"])

    rows = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(vocabulary, dtype=np.int64)
    total[rows["token"].to_numpy()] = rows["n"].to_numpy()
    return total


def class_starts(counts: np.ndarray) -> np.ndarray:
    """Where classes start and end among falling ``counts``: of about the same sum of square roots, and of bounded size.

    Tokens that never occur are one class, whatever its size.
    """
    used = int(np.count_nonzero(counts))
    if used < len(counts):
        return np.append(class_starts(counts[:used]) if used else 0, len(counts))
    mass = np.cumsum(np.sqrt(counts))
    classes = max(int(np.sqrt(used) / 3), 1)  # balances the sum over classes with the sum within one
    share = np.minimum((mass / mass[-1] * classes).astype(np.int64), classes - 1)
    first = np.searchsorted(share, share)
    opens = (np.arange(len(counts)) - first) % MOST_IN_CLASS == 0
    return np.append(np.flatnonzero(opens), len(counts))


def _softmax(values: np.ndarray, wanted: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the wanted column of each row; with ``learn`` also the slope of its negative (the probabilities, less one there)."""
    if values.max() > STEEPEST or values.min() < -STEEPEST:
        values -= values.max(axis=1, keepdims=True)
    place = np.arange(0, values.size, values.shape[1]) + wanted
    flat = values.reshape(-1)
    logs = flat[place]
    np.exp(values, out=values)
    total = values @ np.ones(values.shape[1], dtype=values.dtype)
    if learn:
        values *= (1 / total)[:, None]
        flat[place] -= 1
    return logs - np.log(total), values


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of token numbers; numpy sorts 16-bit ones digit by digit, in a fraction of the time."""
    return np.argsort(values.astype(np.uint16) if values.max(initial=0) < 1 << 16 else values, kind="stable")


class Network:
    """Embeddings of the neighbours, a hidden layer, and a softmax over classes and over the tokens of each class.

    Inside, tokens are numbered by falling frequency. Every row of weights has
    the sum of its squared slopes in ``sums``, which sets its step size.
    Before any training each token has its share of the corpus. Those that
    never occur cannot be told apart, so they share their class evenly.
    """

    def __init__(self, counts: np.ndarray, seed: int = 5):
        draw, size = np.random.default_rng(seed), len(counts)
        order = np.argsort(-counts, kind="stable")
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[order] = np.arange(size)
        self.used = int(np.count_nonzero(counts))
        self.edge = size  # beside the first and the last token
        self.starts = class_starts(counts[order])
        self.class_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        share = counts[order] + 0.1
        mass = np.add.reduceat(share, self.starts[:-1])
        biased = lambda bias: np.concatenate((np.zeros((len(bias), WIDTH)), np.log(bias / bias.sum())[:, None]), axis=1)
        self.weights = [w.astype(np.float32) for w in (
            draw.normal(0, 0.3, (size + 1, WIDTH)), draw.normal(0, 0.5, (2 * NEAR, WIDTH)), biased(mass), biased(share))]
        self.sums = [np.full(len(w), 1e-6, dtype=np.float32) for w in self.weights]

    def stream(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts in a row with edges around each, and the place of every token."""
        places = np.arange(len(ids)) + NEAR * (1 + np.repeat(np.arange(len(sizes)), sizes))
        row = np.full(len(ids) + NEAR * (len(sizes) + 1), self.edge)
        row[places] = self.rank[ids]
        return row, places

    def _step(self, part: int, rows, slope: np.ndarray) -> None:
        self.sums[part][rows] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        self.weights[part][rows] -= RATE * slope / np.sqrt(self.sums[part][rows])[:, None]

    def look(self, row: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log-probability of every place of ``row`` but the outer ``NEAR``, 0 at edges; with ``learn``, take a training step."""
        inputs, positions, classes, tokens = self.weights
        n = len(row) - 2 * NEAR
        vectors = inputs.take(row, axis=0)
        context, product = np.zeros((n, WIDTH), dtype=np.float32), np.empty((n, WIDTH), dtype=np.float32)
        for k, position in zip(_OFFSETS, positions):
            context += np.multiply(vectors[k:k + n], position, out=product)
        hidden = np.ones((n, WIDTH + 1), dtype=np.float32)
        hidden[:, :-1] = np.tanh(context, out=context)
        wanted = row[NEAR:NEAR + n]
        at = _order(wanted)
        at = at[:np.searchsorted(wanted[at], self.edge)]
        wanted, seen = wanted[at], hidden.take(at, axis=0)
        found, out = _softmax(seen @ classes.T, self.class_of[wanted], learn)
        if learn:
            back, slope = out @ classes, out.T @ seen
        ends = np.searchsorted(wanted, self.starts)
        for k in np.flatnonzero(np.diff(ends)):
            a, b, low, high = ends[k], ends[k + 1], self.starts[k], self.starts[k + 1]
            if high - low == 1 or low >= self.used:
                found[a:b] -= np.log(high - low)
                continue
            logs, out = _softmax(seen[a:b] @ tokens[low:high].T, wanted[a:b] - low, learn)
            found[a:b] += logs
            if learn:
                back[a:b] += out @ tokens[low:high]
                self._step(3, slice(low, high), out.T @ seen[a:b])
        result = np.zeros(n)
        result[at] = found
        if learn:
            into = np.zeros((n, WIDTH), dtype=np.float32)
            into[at] = back[:, :-1] * (1 - seen[:, :-1] ** 2)
            slopes = np.zeros_like(vectors)
            for k, position in zip(_OFFSETS, positions):
                slopes[k:k + n] += np.multiply(into, position, out=product)
            self._step(2, slice(None), slope)
            self._step(1, slice(None), np.stack([np.einsum("ij,ij->j", into, vectors[k:k + n]) for k in _OFFSETS]))
            order = _order(row)
            first = np.flatnonzero(np.diff(row[order], prepend=-1))
            self._step(0, row[order[first]], np.add.reduceat(slopes.take(order, axis=0), first))
        return result

    def token_logs(self, ids: np.ndarray, sizes: np.ndarray, learn: bool = False) -> np.ndarray:
        """Conditional log-probability of every token of texts with ``sizes`` tokens; with ``learn``, train on the way."""
        row, places = self.stream(ids, sizes)
        parts = [self.look(row[k:k + BATCH + 2 * NEAR], learn) for k in range(0, len(row) - 2 * NEAR, BATCH)]
        return np.concatenate([np.zeros(0), *parts])[places - NEAR]


def _train_round(encoded: DataFrame, network: Network, passes: int, tasks: int) -> None:
    """Train copies of the network on the slices, one in each task, and average their changes.

    A row of weights changes by the mean over the copies, each weighted by the
    squared slopes it met there, so a rare token follows those that saw it.
    Changes are added up in two steps, over bundles of tasks and then over the
    bundles, so neither step holds more than the square root of the tasks.
    """
    held, bundle = encoded.sparkSession.sparkContext.broadcast(network), int(np.ceil(np.sqrt(tasks)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = held.value
        own = Network.__new__(Network)
        own.__dict__.update(start.__dict__, weights=[w.copy() for w in start.weights], sums=[s.copy() for s in start.sums])
        slices = ((ids.values.to_numpy(), sizes.values.to_numpy()) for batch in batches for ids, sizes in zip(*batch.columns))
        if passes > 1:
            slices = list(slices) * passes
        for ids, sizes in slices:
            own.token_logs(ids, sizes, learn=True)
        number = TaskContext.get().partitionId() // bundle
        for part, (w, s) in enumerate(zip(own.weights, own.sums)):
            met = (s - start.sums[part])[:, None]
            change = np.concatenate((met * (w - start.weights[part]), met * met, met), axis=1)
            for at in range(0, len(w), _BLOCK_ROWS):
                if met[at:at + _BLOCK_ROWS].any():
                    yield pa.RecordBatch.from_pydict({"part": [part], "at": [at], "bundle": [number], "change": [change[at:at + _BLOCK_ROWS].tobytes()]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(rows["change"].iloc[0]) // 4)
        for change in rows["change"]:
            total += np.frombuffer(change, dtype=np.float32)
        return rows.head(1).assign(change=[total.astype(np.float32).tobytes()])

    schema = "part long, at long, bundle long, change binary"
    changes = encoded.select("ids", "sizes").mapInArrow(train, schema)
    for keys in (("part", "at", "bundle"), ("part", "at")):
        changes = changes.groupBy(*keys).applyInPandas(add_up, schema)
    for r in changes.collect():  # no more than the network itself
        w, s = network.weights[r["part"]], network.sums[r["part"]]
        change = np.frombuffer(r["change"], dtype=np.float32).reshape(-1, w.shape[1] + 2)
        mean = change[:, :-1] / np.maximum(change[:, -1:], 1e-30)
        w[r["at"]:r["at"] + len(mean)] += mean[:, :-1]
        s[r["at"]:r["at"] + len(mean)] += mean[:, -1]
    held.destroy()


def fit(encoded: DataFrame, tokenizer: str, passes: int = 1) -> Network:
    """Train on every token of every document of ``encode``, ``passes`` times.

    What reaches the driver is bounded by the network's size.
    """
    from tokenizers import Tokenizer

    counts = token_totals(encoded, Tokenizer.from_file(tokenizer).get_vocab_size())
    network, total = Network(counts), int(counts.sum())
    rounds = [r["round"] for r in encoded.select("round").distinct().orderBy("round").collect()] if total else []
    for number in rounds:
        tasks = -(-total // (len(rounds) * SLICE_TOKENS))
        _train_round(encoded.where(F.col("round") == number).coalesce(tasks), network, passes, tasks)
    return network


def pseudo_likelihood(encoded: DataFrame, network: Network, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``log_likelihood`` (sum over the tokens) and ``per_token`` (its mean, null without tokens) of every document of ``encode``.

    Repeated rows are each scored.
    """
    kind = encoded.schema["keys"].dataType.elementType.simpleString()
    held = encoded.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sizes, ids in zip(*batch.columns):
                n = sizes.values.to_numpy()
                total = np.bincount(np.repeat(np.arange(len(n)), n), held.value.token_logs(ids.values.to_numpy(), n), minlength=len(n))
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(n), pa.array(total), pa.array(total / np.maximum(n, 1), mask=n == 0)],
                                                 names=[key, "n_tokens", "log_likelihood", "per_token"])

    return encoded.select("keys", "sizes", "ids").mapInArrow(score, f"`{key}` {kind}, n_tokens long, log_likelihood double, per_token double")
