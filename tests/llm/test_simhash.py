"""Fingerprints and their groups against a direct comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from pairlab.llm import simhash
from pairlab.llm.covering_codes import anchors

SCHEMA = "doc_id long, text string, id string, print string, salt string"


def direct_fingerprint(text: str | None) -> int:
    words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def direct_groups(prints: dict[int, int], bits: int = 4) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
            if least < group[i]:
                group[i], changed = least, True
    return group


def test_linked_fingerprints_share_an_anchor():
    draw = np.random.default_rng(8)
    prints = draw.integers(0, 1 << 64, 400, dtype=np.uint64)
    for differing in range(5):
        flips = np.array([sum(1 << int(b) for b in draw.choice(64, differing, replace=False)) for _ in prints], dtype=np.uint64)
        a, b = (set(zip(*(x.tolist() for x in anchors(p)))) for p in (prints, prints ^ flips))
        assert {row for row, _ in a & b} == set(range(len(prints)))


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    draw = random.Random(2)
    text = " ".join("".join(draw.choices("abcXYZé", k=draw.randint(1, 8))) for _ in range(400)) + "\n"
    monkeypatch.setattr(simhash, "_PIECE", 7)
    assert simhash.fingerprint(text.encode()) == direct_fingerprint(text)


def test_fingerprint_groups(spark):
    draw = random.Random(5)
    sentence = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    base = sentence(300)
    texts = [None, "", " \n", "one", "one two three", "ONE  two\tthree", "a b c d", base, base.upper(), "x " * 5000]
    texts += [base + " " + sentence(k % 7) for k in range(40)] + [sentence(12) for _ in range(30)]
    rows = [(i, t, "x", "p", "s") for i, t in enumerate(texts)]
    prints = {i: direct_fingerprint(t) for i, t in enumerate(texts)}
    want = Counter((i, f"{prints[i]:016x}", group) for i, group in direct_groups(prints).items())
    one = f"{prints[3]:016x}"
    want += Counter([(3, one, 3), (None, one, 3)])  # a repeated row, and one without an id
    docs = spark.createDataFrame([*rows, rows[3], (None, "one", "x", "p", "s")], SCHEMA).repartition(3)
    assert Counter(tuple(r) for r in simhash.fingerprint_groups(docs).collect()) == want
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


def test_crowded_anchors_are_compared_in_blocks(spark):
    draw = random.Random(3)
    prints = {int(p) - (1 << 63): int(p) for p in {sum(1 << draw.randrange(20) for _ in range(3)) + (1 << 63) * draw.randint(0, 1) for _ in range(300)}}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints.values()]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    want = direct_groups({p: p % (1 << 64) for p in signed}, 2)
    for crowd in (8, 5000):
        links = simhash.linked_prints(frame, bits=2, crowd=crowd).distinct().collect()
        assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in links)
        group = {p: p for p in signed}
        for _ in signed:
            before = dict(group)
            for r in links:
                group[r.a] = group[r.b] = min(group[r.a], group[r.b])
            if group == before:
                break
        assert group == want
