"""Suffix arrays in linear steps, by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (small integers) in lexicographic order.

    First, suffixes are grouped by their first value.  Groups are taken in descending
    order.  Each member points to the nearest suffix before it that is in a
    lower group, and that suffix's prefix grows by the member's: it moves to a new
    group just above its own, the higher the more members point to it.  In the end,
    a group holds the suffixes with one Lyndon prefix.  Second, groups are filled
    in ascending order: once a suffix has its place, the suffixes whose prefix
    ends right before it take the next places of their groups.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(text, kind="stable")
    cuts = np.flatnonzero(np.diff(text[order])) + 1
    members = [part.tolist() for part in np.split(order, cuts)]
    group = np.zeros(n, np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff(np.concatenate([[0], cuts, [n]])))
    group = group.tolist()
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    live = [len(x) for x in members]
    done = [False] * len(members)
    before = [-1] * n

    current, descending = len(members) - 1, []
    while current >= 0:
        done[current] = True
        own = members[current]
        if live[current] < len(own):
            own = [i for i in own if group[i] == current]
        descending.append((current, len(own)))
        if len(own) > 1:
            own.sort()
        for i in own:
            j = i - 1
            while j >= 0 and done[group[j]]:
                j = before[j]
            before[i] = j
        if len(own) == 1:
            moved = {(group[j], 1): [j]} if j >= 0 and live[group[j]] > 1 else {}
        else:
            moved = {}
            for j, times in Counter([before[i] for i in own]).items():
                if j >= 0:
                    moved.setdefault((group[j], times), []).append(j)
        # With the most pointers first, each new group goes right above the old one.
        for old, times in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            found = moved[old, times]
            if len(found) == live[old]:
                continue  # all that is left of the group moves on together
            new, upper = len(members), above[old]
            live[old] -= len(found)
            members.append(found)
            live.append(len(found))
            for j in found:
                group[j] = new
            above.append(upper)
            below.append(old)
            above[old] = below[upper] = new
            done.append(False)
        current = below[current]

    place, total = [0] * len(members), 0
    for g, size in reversed(descending):
        place[g], total = total, total + size
    out, placed, following = [0] * n, [False] * n, n
    for i in range(n + 1):
        j = following - 1
        while j >= 0 and not placed[j]:
            out[place[group[j]]] = j
            place[group[j]] += 1
            placed[j] = True
            j = before[j]
        following = out[i] if i < n else 0
    return np.array(out)
