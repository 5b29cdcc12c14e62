"""Words, lines and their hashes of a whole Arrow batch of texts at once.

Texts stay the UTF-8 bytes that Arrow holds. A block is a run of texts of
about a megabyte, so the arrays made for it stay small whatever the batch size;
one longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_PIECE = 1 << 16
_U64 = np.uint64


def byte_set(chars: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_set(b" \t\n\x0b\x0c\r")
IS_CONTINUATION = byte_set(bytes(range(0x80, 0xC0)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class Block:
    """Texts ``first`` to ``first + len(block)`` of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int = 0

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Block:
        """A block of the given texts only."""
        sizes = np.diff(self.offsets)[rows]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        data = self.data[np.repeat(self.offsets[:-1][rows] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return Block(data, offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.offsets])


def as_block(column: pa.Array | pa.ChunkedArray) -> Block:
    """The texts of an Arrow string column; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return Block(raw[at[0]:at[-1]], at - at[0])


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column into blocks of about ``size`` bytes."""
    whole = as_block(column)
    first = 0
    while first < len(whole):
        last = int(np.searchsorted(whole.offsets, whole.offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(whole))
        at = whole.offsets[first:last + 1]
        yield Block(whole.data[at[0]:at[-1]], at - at[0], first)
        first = last


def runs(block: Block, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every longest run of bytes that are no separators."""
    if not len(block.data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    opens = np.zeros(len(block.data) + 1, dtype=bool)
    opens[block.offsets] = True
    inside = ~separator
    start, end = inside.copy(), inside.copy()
    start[1:] &= separator[:-1] | opens[1:-1]
    end[:-1] &= separator[1:] | opens[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    text = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(starts, block.offsets)))
    return text, starts, ends


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every word: what ASCII white space separates."""
    return runs(block, IS_SPACE[block.data])


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every line; a text of n line feeds has n + 1 lines."""
    breaks = np.flatnonzero(block.data == 10)
    per_text = np.diff(np.searchsorted(breaks, block.offsets)) + 1
    text = np.repeat(np.arange(len(block)), per_text)
    last = np.cumsum(per_text) - 1
    starts, ends = np.zeros(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int64)
    inner = np.ones(len(text), dtype=bool)
    inner[last] = False
    ends[last] = block.offsets[1:]
    ends[inner] = breaks
    starts[1:] = np.where(inner[:-1], ends[:-1] + 1, 0)
    starts[np.concatenate(([0], last[:-1] + 1)) if len(last) else last] = block.offsets[:-1]
    return text, starts, ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate((np.ones(1, dtype=_U64), np.cumprod(np.full(_PIECE, _U64(base)))))


_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class SpanHash:
    """64-bit hashes of byte spans: a polynomial in one odd base over random byte weights, then mixed.

    Bytes are summed up in pieces of 64 KB, so the memory that a hash takes
    does not depend on the length of a span.
    """

    def __init__(self, seed: int = 0, lower: bool = False):
        raw = np.random.PCG64(1000 + seed).random_raw(256)
        self.weights = raw[LOWER] if lower else raw

    def _sums(self, piece: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(piece) + 1, dtype=_U64)
        np.cumsum(self.weights[piece] * _UP[:len(piece)], out=sums[1:])
        return sums

    def _long(self, span: np.ndarray) -> np.uint64:
        """The polynomial of a span of more than one piece."""
        total, step, shift = 0, pow(_BASE, _PIECE, 1 << 64), 1
        for at in range(0, len(span), _PIECE):
            total += int(self._sums(span[at:at + _PIECE])[-1]) * shift
            shift = shift * step % (1 << 64)
        return _U64(total % (1 << 64))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash ``data[starts[i]:ends[i]]`` for ascending spans that do not overlap."""
        out = np.empty(len(starts), dtype=_U64)
        at = 0
        with np.errstate(over="ignore"):
            while at < len(starts):
                low = starts[at]
                to = int(np.searchsorted(ends, low + _PIECE, side="right"))
                if to <= at:
                    out[at] = mix(self._long(data[low:ends[at]]) + _U64(ends[at] - low))
                    at += 1
                    continue
                sums = self._sums(data[low:ends[to - 1]])
                s, e = starts[at:to] - low, ends[at:to] - low
                out[at:to] = mix((sums[e] - sums[s]) * _DOWN[s] + (e - s).astype(_U64))
                at = to
        return out


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` neighbouring words of one text."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U64)
    first = np.flatnonzero(text[size - 1:] == text[:len(text) - size + 1])
    total = np.zeros(len(first), dtype=_U64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * _U64(0x9E3779B97F4A7C15) + hashes[first + k]
        return first, mix(total)


def repeated(values: np.ndarray) -> np.ndarray:
    """True for every value that is there twice or more."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def seen_before(values: np.ndarray) -> np.ndarray:
    """True for every value that an earlier place holds too."""
    order = np.argsort(values, kind="stable")
    out = np.zeros(len(values), dtype=bool)
    out[order[1:][values[order][1:] == values[order][:-1]]] = True
    return out


def within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only if the text number is equal too."""
    with np.errstate(over="ignore"):
        return hashes ^ mix(text.astype(_U64) + _U64(1))
