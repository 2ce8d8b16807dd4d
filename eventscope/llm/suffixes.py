"""Suffix arrays of byte blocks in numpy: construction, common prefixes and look-ups of substrings."""

from __future__ import annotations

import numpy as np

#: A sort key holds two ranks and a position in one unsigned 64-bit integer.
BITS = 21
MAX_BYTES = (1 << BITS) - 2
_MASK = np.uint64((1 << BITS) - 1)
_SHIFT = np.uint64(BITS)
_HEAD = 5


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in byte order (a suffix precedes its own extensions).

    Suffixes are first sorted by five bytes. Then, as Larsson and Sadakane do, only groups that are still
    tied are refined, each time by the rank of what follows, so the compared length doubles. ``text`` may
    hold ``MAX_BYTES`` bytes at most.
    """
    n = len(text)
    if n > MAX_BYTES:
        raise ValueError(f"a block holds {MAX_BYTES} bytes at most, not {n}")
    if n == 0:
        return np.zeros(0, np.int64)
    padded = np.concatenate([text, np.zeros(_HEAD, np.uint8)])
    keys = np.zeros(n, np.uint64)
    for k in range(_HEAD):
        keys = keys << np.uint64(8) | padded[k : n + k]
    # A suffix that ends within the head sorts before longer ones with zero bytes there: at most four, put right below.
    keys = np.sort(keys << _SHIFT | np.arange(n, dtype=np.uint64))
    order = (keys & _MASK).astype(np.int64)
    ranks = np.zeros(n + _HEAD + 1, np.uint64)
    slots, first = np.arange(n), _group_starts(keys >> _SHIFT)
    length = 0 if (text[-_HEAD:] == 0).any() else _HEAD
    if length == 0:
        keys = np.sort(text.astype(np.uint64) << _SHIFT | np.arange(n, dtype=np.uint64))
        order, first, length = (keys & _MASK).astype(np.int64), _group_starts(keys >> _SHIFT), 1
    while True:
        at = order[slots]
        ranks[at] = slots[first].astype(np.uint64) + np.uint64(1)
        tied = _tied(first)
        slots, at, first = slots[tied], at[tied], first[tied]
        if not len(slots):
            return order
        follow = ranks[np.minimum(at + length, n)]
        keys = np.sort((ranks[at] << _SHIFT | follow) << _SHIFT | at.astype(np.uint64))
        order[slots] = (keys & _MASK).astype(np.int64)
        first = _group_starts(keys >> _SHIFT)
        length *= 2


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each place in a sorted array, the first place with the same value."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    return starts[np.cumsum(new) - 1]


def _tied(first: np.ndarray) -> np.ndarray:
    same = np.zeros(len(first) + 1, bool)
    same[1:-1] = first[1:] == first[:-1]
    return same[1:] | same[:-1]


def _eights(text: np.ndarray, spare: int) -> np.ndarray:
    """The eight bytes from each position on, as one integer (zeros follow the text)."""
    padded = np.concatenate([text, np.zeros(spare + 8, np.uint8)])
    return np.ndarray((len(text) + spare,), "<u8", padded, strides=(1,))


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, lane: int = 64) -> np.ndarray:
    """For each place in the suffix array, the bytes shared with the suffix before it, counted up to ``limit``.

    Kasai's rule: the suffix one byte further on shares at least one byte less. Runs of ``lane`` positions
    carry that count on, all runs side by side.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    eights, shared = _eights(text, limit + 8), np.zeros(n, np.int64)
    carried = np.zeros(-(-n // lane), np.int64)
    for step in range(min(lane, n)):
        at = np.arange(step, n, lane)
        other, count = before[at], np.maximum(carried[: len(at)] - 1, 0)
        count[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (count < limit))
        while len(going):
            here = count[going]
            differ = eights[at[going] + here] ^ eights[other[going] + here]
            whole = differ == 0
            equal = np.where(whole, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3)
            count[going] = here + equal
            going = going[whole & (here + 8 < limit)]
        count = np.minimum(count, np.minimum(limit, n - np.maximum(at, other)))
        shared[at] = count
        carried[: len(at)] = count
    return shared[order]


def found_in(text: np.ndarray, starts: np.ndarray, known: np.ndarray, sorted_starts: np.ndarray, length: int) -> np.ndarray:
    """Which substrings ``text[s : s + length]`` equal one of those of ``known``, whose starts are in suffix order.

    All look-ups do one binary search side by side.
    """
    mine, theirs = _eights(text, 8).byteswap(), _eights(known, 8).byteswap()
    cut = np.uint64(2**64 - 2 ** (8 * (8 - length % 8))) if length % 8 else np.uint64(2**64 - 1)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(sorted_starts), np.int64)
    found = np.zeros(len(starts), bool)
    while len(going := np.flatnonzero((low < high) & ~found)):
        middle = (low[going] + high[going]) // 2
        a, b = starts[going], sorted_starts[middle]
        sign, open_ = np.zeros(len(going), np.int8), np.arange(len(going))
        for k in range(0, length, 8):
            x, y = mine[a[open_] + k], theirs[b[open_] + k]
            if k + 8 > length:
                x, y = x & cut, y & cut
            sign[open_] = (x > y).astype(np.int8) - (x < y).astype(np.int8)
            open_ = open_[x == y]
            if not len(open_):
                break
        found[going[sign == 0]] = True
        low[going[sign > 0]] = middle[sign > 0] + 1
        high[going[sign < 0]] = middle[sign < 0]
    return found
