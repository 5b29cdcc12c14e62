"""Lyndon arrays, runs and collapsed texts against direct versions. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairlab.llm import periodic_runs
from pairlab.llm.lyndon import lyndon_array, runs

sequences = st.lists(st.integers(0, 3), max_size=40)


def direct_runs(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length, own = i - start + p, words[start:i + p]
                if i > start and length >= max(min_length, min_repeats * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                    found.append((start, length, p))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@given(sequences)
@settings(max_examples=200, deadline=None)
def test_lyndon_array(words):
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    want = [max(n for n in range(1, len(words) - i + 1) if is_lyndon(words[i:i + n])) for i in range(len(words))]
    assert lyndon_array(np.array(words, dtype=np.int64)).tolist() == want


@given(sequences, st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 12), st.integers(2, 4))
@settings(max_examples=300, deadline=None)
def test_runs(words, root, times, repeats):
    words = words[:9] + root * times + words[9:]
    for least in (1, 9):
        assert runs(np.array(words, dtype=np.int64), least, repeats) == direct_runs(words, least, repeats)


def test_find_runs(spark):
    draw = random.Random(9)
    texts = [None, "", " \n ", "one", "la " * 23, "la " * 24, "a b\n" * 30 + "end", "\ta b c  " * 9 + "x " + "a b c " * 9]
    for _ in range(80):
        root = [draw.choice(["é", "b", "cc"]) for _ in range(draw.randint(1, 12))]
        noise = lambda: [draw.choice("abcdefgh") for _ in range(draw.randint(0, 30))]
        texts.append("  ".join(noise() + root * draw.randint(1, 9) + noise() + root[:3] * draw.randint(1, 14)))
    rows = [(i, t, "x", "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, id string, runs string").repartition(3)
    got = periodic_runs.find_runs(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        words = (texts[r.doc_id] or "").split()
        want = direct_runs(words, 24, 3)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    report = {r.doc_id: r for r in periodic_runs.run_report(periodic_runs.find_runs(docs)).collect()}
    assert report[0].n_runs == 0 and report[0].start is None and report[0].exponent_milli is None
    assert tuple(report[6])[1:6] == (1, 0, 60, 2, 30000)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(docs, min_repeats=2)
