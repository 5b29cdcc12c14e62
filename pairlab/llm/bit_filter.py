"""A bitmap of fixed size over the hashes of one side of a join.

It thins out the other side before its rows are shuffled. The join still
follows and decides, so a crowded bitmap only filters less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 2**26 bits are 8 MB, whatever the number of rows
_PER_ROW = 32_768  # bits in each bitmap of bitmap_construct_agg


def bitmap_of(hashes: DataFrame, column: str) -> np.ndarray:
    """Bytes with a bit set for the low ``BITS`` bits of each 64-bit hash in ``column``."""
    slot = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    parts = (hashes.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _PER_ROW).alias("part"))
             .agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(_PER_ROW))).alias("bits")))
    bits = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        start = row["part"] * _PER_ROW // 8
        bits[start:start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that were not in the bitmap's column."""
    slot = hashes.astype(np.uint64, copy=False) & np.uint64((1 << BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
