"""Sort all suffixes of a sequence in linear time, by grouping them.

Suffixes with the same longest Lyndon prefix form a group. These groups are
found first, from the greatest to the smallest: each suffix of a group extends
the prefix of its previous smaller suffix, which therefore moves to a new group
just above its old one. Afterwards one pass in ascending order gives every
suffix its place within its group. Nothing is renamed and no step repeated on a
shorter sequence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix, the place where its group begins in the suffix order, and its previous smaller suffix (or -1)."""
    order = sorted(range(len(text)), key=text.__getitem__)
    place, group, size = [0] * len(text), [0] * len(text), Counter()
    begin = 0
    for at, i in enumerate(order):
        if text[i] != text[order[begin]]:
            begin = at
        place[i], group[i] = at, begin
        size[begin] += 1

    smaller = [-1] * len(text)
    end = len(text)
    while end:
        begin = group[order[end - 1]]
        extended: Counter[int] = Counter()
        for i in sorted(order[begin:end]):
            j = i - 1
            while j >= 0 and group[j] >= begin:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                extended[j] += 1
        # Prefixes that are extended more often are greater, so they move up first.
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in extended.items():
            moves[-times, group[j]].append(j)
        for (_, old), members in sorted(moves.items()):
            if len(members) == size[old]:
                continue
            size[old] -= len(members)
            new = old + size[old]
            size[new] = len(members)
            for to, j in enumerate(members, new):
                # Members still to come may stand here; they are found again by their place.
                other, here = order[to], place[j]
                order[to], order[here] = j, other
                place[j], place[other] = to, here
                group[j] = new
        end = begin
    return group, smaller


def suffix_order(text: Sequence[int]) -> list[int]:
    """Where the suffixes of ``text`` start, from the smallest suffix to the greatest."""
    group, smaller = lyndon_groups(text)
    order, free, placed = [0] * len(text), list(range(len(text))), bytearray(len(text))
    i = len(text) - 1
    for at in range(len(text)):
        # The suffix before one that is next in order comes next in its own group, and so do its previous smaller ones.
        while i >= 0 and not placed[i]:
            placed[i] = 1
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = smaller[i]
        i = order[at] - 1
    return order
