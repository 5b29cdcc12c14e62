"""Lyndon arrays and the runs (maximal repetitions) of a sequence."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

_OPEN = -2


def lyndon_array(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place of ``ranks``.

    This is the grouping phase of Baier's suffix sorting. Suffixes are grouped
    by their first element, and groups are taken from the highest down. Each
    suffix of a group points at the nearest earlier one of a lower group;
    those pointed at leave their group for a new one just above it, whose
    common start is longer by as many times the start of the group taken as
    there were pointers. When a group is taken, its common start is the
    longest Lyndon word at each of its places.
    """
    _, first = np.unique(ranks, return_inverse=True)
    order = np.argsort(first, kind="stable")
    members = [m.tolist() for m in np.split(order, np.flatnonzero(np.diff(first[order])) + 1)] if len(ranks) else []
    group, width = first.tolist(), [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, longest = [_OPEN] * len(group), [0] * len(group)  # ``before`` is set once a suffix has been taken
    now = len(members) - 1
    while now >= 0:
        size, hits = width[now], []
        for i in members[now]:
            if group[i] != now:
                continue  # it has moved up since
            at = i - 1
            while at >= 0 and (jump := before[at]) != _OPEN:
                at = jump
            before[i], longest[i] = at, size
            if at >= 0:
                hits.append(at)
        members[now] = []
        by_count = defaultdict(list)
        for place, count in Counter(hits).items():
            by_count[count].append(place)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for place in by_count[count]:
                old = group[place]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    width.append(width[old] + count * size)
                    upper = above[old]
                    below.append(old)
                    above.append(upper)
                    above[old], below[upper] = new, new
                members[new].append(place)
                group[place] = new
        now = below[now]
    return np.array(longest, dtype=np.int64)


def _common(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many elements from ``a`` and ``b`` > ``a`` on are equal, going up (``step`` 1) or down (-1)."""
    most = len(words) - b if step > 0 else a + 1
    done, size = 0, 32
    while done < most:
        size = min(size, most - done)
        if step > 0:
            differ = words[a + done:a + done + size] != words[b + done:b + done + size]
        else:
            differ = (words[a - done - size + 1:a - done + 1] != words[b - done - size + 1:b - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 2
    return most


def runs(words: np.ndarray, min_length: int, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal stretch of ``words`` that repeats.

    It must be at least ``min_length`` and ``min_repeats`` (two or more)
    periods long. A run holds Lyndon words as long as its period, under the
    order of the elements or the reverse one. Each is extended both ways as far
    as elements one period apart agree.
    """
    found = set()
    ranks = np.unique(words, return_inverse=True)[1]
    for order in (ranks, -ranks):
        period = lyndon_array(order)
        place = np.arange(len(words))
        after = place + period
        root = after < len(words)
        root[root] = words[place[root]] == words[after[root]]
        reached: dict[int, int] = {}
        for i in np.flatnonzero(root).tolist():
            p = int(period[i])
            if i < reached.get(p, 0):
                continue  # inside the last run of this period
            end = i + p + _common(words, i, i + p, 1)
            start = i - (_common(words, i - 1, i + p - 1, -1) if i else 0)
            reached[p] = end - p
            if end - start >= max(min_length, min_repeats * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))
