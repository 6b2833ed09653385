"""Linear suffix sorting by grouping, without recursion.

Suffixes are grouped by their longest Lyndon prefix.  Groups are taken in descending order, and
every member points to the nearest suffix before it that is still in a lower group: the Lyndon
prefix of that one grows by the member's.  When all groups are final, suffixes are given out from
the smallest on, each one placing those that point along the same way before it.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; a prefix comes before what it
    begins."""
    size = len(text)
    group, smaller, descending = _lyndon_groups(text)
    place, total = {}, 0
    for g, count in reversed(descending):
        place[g] = total
        total += count
    order = [-1] * size
    for i in range(-1, size):
        s = (order[i] if i >= 0 else size) - 1
        while s >= 0 and group[s] >= 0:
            g = group[s]
            group[s] = -1  # given out
            order[place[g]] = s
            place[g] += 1
            s = smaller[s]
    return order


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int], list[tuple[int, int]]]:
    """The group of every suffix, the nearest smaller suffix before it (or -1), and all groups
    with their sizes in descending order."""
    symbols = sorted(set(text))
    number = {symbol: g for g, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    # jump[i + 1] leads from i towards the nearest place up to i whose group is still to come.
    jump = list(range(len(text) + 1))
    smaller = [-1] * len(text)
    descending: list[tuple[int, int]] = []
    current = len(symbols) - 1
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in taken:
            jump[i + 1] = i
        pointed: dict[int, int] = {}
        for i in taken:
            at = jump[i]
            while jump[at] != at:
                jump[at] = at = jump[jump[at]]
            jump[i + 1] = at
            if at:
                smaller[i] = at - 1
                pointed[at - 1] = pointed.get(at - 1, 0) + 1
        if taken:
            descending.append((current, len(taken)))
        split: dict[tuple[int, int], list[int]] = {}
        for i, times in pointed.items():
            split.setdefault((times, group[i]), []).append(i)
        # Those pointed to most often come highest: each part goes right above its old group.
        for key in sorted(split, reverse=True):
            old, new = key[1], len(members)
            members.append(split[key])
            for i in split[key]:
                group[i] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = below[up] = new
        current = below[current]
    return group, smaller, descending
