"""Anchors for 64-bit fingerprints: the words of a covering code.

Three perfect codes side by side cover the first 53 bits: two Golay codes of
23 bits, where every value is within 3 bits of exactly one code word, and a
Hamming code of 7 bits, where it is within 1. Their combined words are the
anchors. Two fingerprints that differ in at most ``2 * slack`` bits have a
value midway that is within ``slack`` bits of both. The anchor nearest to that
value is within the covering radius plus ``slack`` of both, so they always
share an anchor.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

# Length, generator polynomial and covering radius of each code, and the bit where it starts.
CODES = [(23, 0b101011100011, 3, 0), (23, 0b101011100011, 3, 23), (7, 0b1011, 1, 46)]
_USED = np.uint64((1 << 53) - 1)


def _remainder(value: int, polynomial: int) -> int:
    while value.bit_length() >= polynomial.bit_length():
        value ^= polynomial << (value.bit_length() - polynomial.bit_length())
    return value


@cache
def _syndromes(length: int, polynomial: int) -> np.ndarray:
    """Remainders of all values of each byte; the remainder of a value is the XOR of those of its bytes."""
    return np.array([[_remainder((b << 8 * k) & ((1 << length) - 1), polynomial) for b in range(256)] for k in range(3)])


@cache
def _steps(length: int, polynomial: int, radius: int, excess: int) -> tuple[np.ndarray, np.ndarray]:
    """How to get from a value to the code words ``radius + excess`` bits away (for 0: at most ``radius``).

    The differences stand in the order of the value's remainder; the second
    array says where those of each remainder start.
    """
    weights = range(radius + 1) if excess == 0 else [radius + excess]
    flips = np.array([sum(1 << bit for bit in bits) for w in weights for bits in combinations(range(length), w)], dtype=np.uint64)
    remainder = _remainders(flips, length, polynomial)
    order = np.argsort(remainder, kind="stable")
    return flips[order], np.searchsorted(remainder[order], np.arange((1 << polynomial.bit_length() - 1) + 1))


def _remainders(values: np.ndarray, length: int, polynomial: int) -> np.ndarray:
    table = _syndromes(length, polynomial)
    part = values & np.uint64((1 << length) - 1)
    return np.bitwise_xor.reduce([table[k][(part >> np.uint64(8 * k) & np.uint64(255)).astype(np.int64)] for k in range(3)])


def anchors(prints: np.ndarray, slack: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The anchors within the covering radius plus ``slack`` of each fingerprint.

    Returns the place of the fingerprint and the anchor, ordered by place.
    """
    row, anchor, used = np.arange(len(prints)), prints & _USED, np.zeros(len(prints), dtype=np.int64)
    for length, polynomial, radius, start in CODES:
        remainder = _remainders(prints >> np.uint64(start), length, polynomial)
        parts = []
        for excess in range(slack + 1):
            flips, bounds = _steps(length, polynomial, radius, excess)
            open_ = np.flatnonzero(used + excess <= slack)
            first = bounds[remainder[row[open_]]]
            count = bounds[remainder[row[open_]] + 1] - first
            source = np.repeat(open_, count)
            flip = flips[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
            parts.append((row[source], anchor[source] ^ (flip << np.uint64(start)), used[source] + excess))
        row, anchor, used = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(row, kind="stable")
    return row[order], anchor[order]
