"""Trees as balanced parentheses, with the least excess of every block of them."""

from __future__ import annotations

import numpy as np

_BLOCK = 32


class Parentheses:
    """The parentheses of a tree whose nodes are given by their depth in preorder.

    ``opens`` has the place of each node's opening parenthesis. The excess of a
    place is how many are open there; a tree of minima over blocks of places
    leads to the first one below a given excess in a logarithmic number of steps.
    """

    def __init__(self, depth: np.ndarray):
        closes = depth - np.append(depth[1:], 0) + 1
        self.opens = np.arange(len(depth)) + np.cumsum(closes) - closes
        self.is_open = np.zeros(2 * len(depth), dtype=bool)
        self.is_open[self.opens] = True
        self.excess = np.cumsum(np.where(self.is_open, 1, -1)).astype(np.int32)
        self._blocks = 1 << max((-(-len(self.excess) // _BLOCK) - 1).bit_length(), 0)
        padded = np.full(self._blocks * _BLOCK, np.iinfo(np.int32).max, dtype=np.int32)
        padded[:len(self.excess)] = self.excess
        self._least = np.empty(2 * self._blocks, dtype=np.int32)
        self._least[self._blocks:] = padded.reshape(-1, _BLOCK).min(axis=1)
        level = self._blocks
        while level > 1:
            self._least[level // 2:level] = self._least[level:2 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def _scan(self, at: np.ndarray, goal: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Move ``at`` to the first place below ``goal`` in its block; returns the rows that found none."""
        left = []
        while len(rows):
            rows = rows[self.excess[at[rows]] >= goal[rows]]
            at[rows] += 1
            edge = at[rows] % _BLOCK == 0
            left.append(rows[edge])
            rows = rows[~edge]
        return np.concatenate(left) if left else rows

    def find_close(self) -> np.ndarray:
        """The place of each node's closing parenthesis."""
        at, goal = self.opens + 1, self.excess[self.opens]
        inside = at % _BLOCK != 0
        rows = np.concatenate((np.flatnonzero(~inside), self._scan(at, goal, np.flatnonzero(inside))))
        block = at[rows] // _BLOCK + self._blocks
        while len(up := np.flatnonzero(self._least[block] >= goal[rows])):
            following = block[up] + 1
            block[up] = following // (following & -following)  # the largest range that starts there
        while len(down := np.flatnonzero(block < self._blocks)):
            first = 2 * block[down]
            block[down] = first + (self._least[first] >= goal[rows[down]])
        at[rows] = (block - self._blocks) * _BLOCK
        self._scan(at, goal, rows)
        return at

    def leaves_before(self) -> np.ndarray:
        """How many leaves (an opening parenthesis and its closing one side by side) start before each place."""
        leaf = self.is_open & ~np.append(self.is_open[1:], True)
        return np.concatenate(([0], np.cumsum(leaf)))
