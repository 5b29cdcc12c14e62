"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled texts and one from bad
ones. Text that resembles the good ones gets smaller with the good dictionary.
A logistic curve, fitted on labelled texts that neither dictionary has seen,
turns the normalised difference of the sizes into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 2048  # parts are compressed on their own, so that a dictionary counts throughout a long text
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)


def parts(text: str) -> list[bytes]:
    data = text.encode()
    return [data[k:k + PART_BYTES] for k in range(0, len(data), PART_BYTES)] or [b""]


@dataclass(frozen=True)
class Model:
    """Both dictionaries and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def measures(self, texts: Sequence[str]) -> np.ndarray:
        return measures(texts, _compressor(self.good), _compressor(self.bad))

    def scores(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ np.array(self.weights), -30, 30)))


def measures(texts: Sequence[str], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """For each text: one, the normalised size difference, and how far it compresses at all."""
    rows = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        cut = parts(text)
        small, large = sum(len(good.compress(p)) for p in cut), sum(len(bad.compress(p)) for p in cut)
        rows[i, 1] = 10 * (large - small) / (large + small)
        rows[i, 2] = min(small, large) / (sum(map(len, cut)) + 10)
    return rows


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(good: Sequence[str], bad: Sequence[str], share_good: float) -> Model:
    """Dictionaries from the even texts of each class, the curve from the odd ones.

    ``share_good`` is the share of good texts among all labelled ones; the
    classes are weighted to it, so that scores are probabilities.
    """
    books = []
    for texts in (good, bad):
        samples = [p for text in texts[::2] for p in parts(text)]
        try:
            books.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes())
        except zstandard.ZstdError:  # too few texts to train on: their end serves as it is
            books.append(b"\n".join(samples)[-DICTIONARY_BYTES:] or b" " * 8)
    found = [measures(texts[1::2], *map(_compressor, books)) for texts in (good, bad)]
    x, y = np.concatenate(found), np.concatenate([np.full(len(f), float(k)) for f, k in zip(found, (1, 0))])
    weights = fit_curve(x, y) if len(set(y)) == 2 else np.array([0.0, 1.0, 0.0])
    if 0 < share_good < 1 and len(set(y)) == 2:
        weights[0] += np.log(share_good / (1 - share_good)) - np.log(y.mean() / (1 - y.mean()))
    return Model(*books, tuple(float(w) for w in weights))


def is_held_out(key: str):
    """One fold of four by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 3000) -> Model:
    """Train on at most ``most`` labelled texts of each class outside the held-out fold, chosen by a hash of their id."""
    known = labels.where(~is_held_out(key) & F.col(label).isin(0, 1)).select(key, label)
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    texts = []
    for value in (1, 0):
        chosen = known.where(F.col(label) == value).orderBy(F.xxhash64(key), key).limit(most).select(key)
        rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key).limit(most).collect()
        texts.append([r[text] or "" for r in rows])
    return train(*texts, share_good=counts.get(1, 0) / max(1, sum(counts.values())))


def quality_scores(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``key``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) of every text.

    Null texts count as empty; repeated rows are each scored; a null key is
    never held out.
    """
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            values = model.scores(measures([t or "" for t in batch.column(2).to_pylist()], good, bad))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values), pa.array((values >= threshold).astype(np.int32))],
                                             names=[key, "held_out", "score", "predicted"])

    return docs.select(key, is_held_out(key).alias("held_out"), F.col(text).cast("string")).mapInArrow(
        score, f"`{key}` {kind}, held_out boolean, score double, predicted int")
