"""The tree of shared beginnings against one built from lists. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pairlab.llm import conversation_trie
from pairlab.llm.parentheses import Parentheses


def direct_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                 sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_find_close():
    draw = random.Random(4)
    for nodes in (1, 2, 31, 33, 700, 5000):
        depth = [0]
        while len(depth) < nodes:
            depth.append(draw.randint(max(1, depth[-1] - draw.choice([0, 1, 90])), depth[-1] + 1))
        tree, stack, want = Parentheses(np.array(depth)), [], {}
        for place, opens in enumerate(tree.is_open.tolist()):
            if opens:
                stack.append(place)
            else:
                want[stack.pop()] = place
        assert tree.find_close().tolist() == [want[place] for place in tree.opens.tolist()]


@pytest.mark.parametrize("shard_turns", [3, 40, 100_000])
def test_prefix_nodes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "_IDS", 9)
    draw = random.Random(7)
    rows, conversations = [], {i: [] for i in range(90)}
    for i in range(70):
        turns = [(draw.choice(["user", "bot"]), draw.choice(["hi", "é" * 9, ""])) for _ in range(draw.randint(1, 5))] if i % 3 else [("user", "hi")]
        conversations[i] = turns
        numbers = [None, *range(1, len(turns))]  # the first turn has no number
        rows += [(i, n, None if (role, text) == ("", "") else role, text or None, "x", 5) for n, (role, text) in zip(numbers, turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 5)], "conv_id long, turn int, role string, text string, id string, depth int").repartition(4)
    got = [tuple(r) for r in conversation_trie.prefix_nodes(turns, spark.range(90).withColumnRenamed("id", "conv_id"), shard_turns=shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == direct_nodes(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_nodes(none).count() == 0
