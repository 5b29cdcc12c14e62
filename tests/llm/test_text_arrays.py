"""Hashes of byte spans: equal for equal bytes at any place, and of bounded memory on very long lines."""

from __future__ import annotations

import tracemalloc

import numpy as np

from pairlab.llm import text_arrays as ta


def test_hashes_do_not_depend_on_place():
    draw = np.random.default_rng(5)
    span = draw.integers(97, 123, 150_000).astype(np.uint8)  # longer than one piece
    hash_of = ta.SpanHash(1, lower=True)
    alone = hash_of(span, np.array([0]), np.array([len(span)]))
    data = np.concatenate((span[:70_001], span - 32, span[:5], span[:5]))
    ends = np.cumsum([70_001, len(span), 5, 5])
    found = hash_of(data, ends - [70_001, len(span), 5, 5], ends)
    assert found[1] == alone[0] and found[2] == found[3] and len(set(found.tolist())) == 3


def test_a_very_long_line_takes_little_memory():
    line = np.full(50 << 20, ord("x"), dtype=np.uint8)
    hash_of = ta.SpanHash(2)
    tracemalloc.start()
    hash_of(line, np.array([0]), np.array([len(line)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20
