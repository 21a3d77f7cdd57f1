"""Suffix arrays of byte strings in numpy, and searches between them."""

from __future__ import annotations

import numpy as np

#: Positions that Kasai's algorithm walks at once.
LANES = 1 << 14


def prefix_keys(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them; zeros follow the text."""
    keys = text.astype(np.uint64)
    for width in (1, 2, 4):
        later = np.zeros(len(keys), np.uint64)
        later[:-width] = keys[width:]
        keys = (keys << np.uint64(8 * width)) | later
    return keys


def suffix_array(keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and each position's place in that order.

    Larsson-Sadakane refinement: suffixes sorted by their first bytes are sorted
    by twice as many through the ranks at that distance, and only groups that
    are still tied take part.  Stops when ``depth`` bytes are sorted; suffixes
    tied beyond that stay in any order.
    """
    count = len(keys)
    order = np.argsort(keys, kind="stable")
    new = np.ones(count, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.empty(count, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    reach = 8
    tied = ~new
    tied[:-1] |= ~new[1:]
    places = np.flatnonzero(tied)
    while reach < depth and len(places):
        positions = order[places]
        later = positions + reach
        second = np.where(later < count, rank[np.minimum(later, count - 1)] + 1, 0)
        pair = (rank[positions] << 32) | second
        sort = np.argsort(pair, kind="stable")
        pair, positions = pair[sort], positions[sort]
        order[places] = positions
        head = np.ones(len(places), bool)
        head[1:] = pair[1:] != pair[:-1]
        rank[positions] = np.maximum.accumulate(np.where(head, places, 0))
        still = ~head
        still[:-1] |= ~head[1:]
        places = places[still]
        reach *= 2
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    return order, place


def common_prefixes(text: np.ndarray, order: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in order, up to ``most``.

    Kasai's algorithm: the next position's prefix is at most one byte shorter,
    so comparing resumes there.  That holds where the match's next position also
    stands earlier in order, which suffixes tied beyond the sorted bytes need not
    do; there, comparing starts anew.  At least ``most`` bytes must be sorted.
    Many stretches of the text are walked at once.
    """
    count = len(text)
    before = np.where(place > 0, order[place - 1], count)
    steps = -(-count // LANES)
    lanes = np.arange(0, count, steps)
    shared = np.zeros(len(lanes), np.int64)
    match = np.zeros(len(lanes), np.int64)
    padded = np.concatenate([text.astype(np.int16), np.full(most + 1, -1, np.int16)])
    other = np.concatenate([text.astype(np.int16), np.full(most + 1, -2, np.int16)])
    out = np.zeros(count, np.int64)
    for step in range(steps):
        at = lanes + step
        at = at[at < count]
        follows = place[np.minimum(match[: len(at)] + 1, count - 1)] < place[at]
        shared = np.where(follows, np.maximum(shared[: len(at)] - 1, 0), 0)
        match = before[at]
        active = np.arange(len(at))
        while len(active):
            reach = shared[active]
            more = (reach < most) & (padded[at[active] + reach] == other[match[active] + reach])
            active = active[more]
            shared[active] += 1
        out[at] = shared
    return out[order]


def compare(keys, at, other_keys, other_at, length: int) -> np.ndarray:
    """-1, 0 or 1 as the ``length`` bytes at one position sort before, like or after the other's."""
    result = np.zeros(len(at), np.int8)
    open_ = np.arange(len(at))
    for reach in [*range(0, length - 8, 8), length - 8]:
        one, two = keys[at[open_] + reach], other_keys[other_at[open_] + reach]
        result[open_[one < two]] = -1
        result[open_[one > two]] = 1
        open_ = open_[one == two]
    return result


def found_in(keys, at, other_keys, ordered, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each position stand in the other text, by binary search.

    ``ordered`` holds the other text's positions in the order of their bytes.
    """
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(ordered), np.int64)
    found = np.zeros(len(at), bool)
    while len(open_ := np.flatnonzero((low < high) & ~found)):
        middle = (low[open_] + high[open_]) // 2
        side = compare(keys, at[open_], other_keys, ordered[middle], length)
        found[open_[side == 0]] = True
        high[open_[side < 0]] = middle[side < 0]
        low[open_[side > 0]] = middle[side > 0] + 1
    return found
