"""Repeated substrings of a block of byte strings, by interval expansion on its Burrows-Wheeler transform.

All suffixes that start with a string w form an interval of the sorted suffixes.  Stepping backward
through the transform gives the intervals of cw for each byte c, so a breadth-first walk from the empty
string meets every common prefix by increasing length.  The walk stops at the length that matters: what
is then still together in an interval starts with the same ``length`` bytes.
"""

from __future__ import annotations

import numpy as np

from ledgertrace.llm.encoding import ragged


def bounded_suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``codes`` in the order of their suffixes' first ``length`` codes, ties in any order.

    The depth of the order doubles, and only suffixes that are still tied are sorted again.
    """
    n = len(codes)
    bits = int(codes.max(initial=0) + 1).bit_length()
    depth = max(1, min(length, 63 // bits))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key <<= bits
        key[: max(0, n - k)] += codes[k:] + 1
    order = np.argsort(key)
    slots, rank = np.arange(n), np.empty(n, np.int64)
    while True:
        # ``slots`` are the places of the order that were just sorted by ``key``; a rank is a tie's first place.
        ordered = key[order[slots]]
        first = np.append(True, ordered[1:] != ordered[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        slots = slots[~(first & np.append(first[1:], True))]
        if depth >= length or not len(slots):
            return order
        step = min(depth, length - depth)
        tied = order[slots]
        after = tied + step
        key[tied] = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order[slots] = tied[np.argsort(key[tied])]
        depth += step


def repeated_starts(raw: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the strings ``raw[at[i]:at[i + 1]]``: do its next ``length`` bytes, all within the
    string, also start at another place?"""
    count = len(at) - 1
    # Each string ends with a code of its own, below those of bytes, so that no match runs past an end.
    codes = np.empty(len(raw) + count, np.int64)
    ends = at[1:] + np.arange(count)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[ends] = np.arange(count)
    codes[inside] = raw.astype(np.int64) + count
    n = len(codes)
    order = bounded_suffix_order(codes, length)
    transform = codes[order - 1].astype(np.uint16 if count + 256 <= 1 << 16 else np.int64)
    by_code = np.argsort(transform, kind="stable")
    step_back = np.empty(n, np.int64)
    step_back[by_code] = np.arange(n)
    # The places of the same code before and after each.
    before, after = np.full(n, -1), np.full(n, n)
    again = transform[by_code[1:]] == transform[by_code[:-1]]
    before[by_code[1:][again]] = by_code[:-1][again]
    after[by_code[:-1][again]] = by_code[1:][again]

    # A border at i parts the suffixes of rank i - 1 and i; those of one length come from the last.
    border = np.zeros(n + 1, bool)
    border[n] = True
    first = codes[order]
    new = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    border[new] = True
    until = np.append(new[1:], n)
    for _ in range(length - 1):
        if not len(new):
            break
        size = until - new
        members = ragged(new, size)
        # The first and the last of each code within its interval step back to both ends of an interval.
        # Those intervals are disjoint, so that starts and ends in ascending order belong together.
        starts = np.sort(step_back[members[before[members] < np.repeat(new, size)]])
        ends = np.sort(step_back[members[after[members] >= np.repeat(until, size)]]) + 1
        unknown = ~border[starts]
        new, until = starts[unknown], ends[unknown]
        border[new] = True
    together = np.zeros(n, bool)
    together[order] = ~border[:-1] | ~border[1:]
    return together[inside]
