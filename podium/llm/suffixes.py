"""Suffix arrays, common prefixes and content-defined anchors of byte texts, in numpy."""

from __future__ import annotations

import numpy as np

ANCHOR_BYTES = 32
# Places hashed at once.
HASHED = 1 << 14
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, sorted by their first ``depth`` bytes at least.

    Suffixes start out sorted by a few bytes. A suffix's rank is where its
    group of equals begins, and each round sorts the groups that are left by the
    rank of what follows, which doubles the sorted length.
    """
    n = len(text)
    bits = max(1, n.bit_length())
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    width = int(codes[-1]).bit_length()
    known = max(1, min(depth, (64 - bits) // max(1, width)))
    codes = np.append(codes.astype(np.uint64)[text], np.zeros(known, np.uint64))
    key = np.zeros(n, np.uint64)
    for k in range(known):
        key <<= np.uint64(width)
        key |= codes[k : k + n]
    key = np.sort(key << np.uint64(bits) | np.arange(n, dtype=np.uint64))
    low = np.uint64((1 << bits) - 1)
    order = (key & low).astype(np.int64)
    fresh = np.append(True, np.diff(key >> np.uint64(bits)) != 0)[:n]
    starts = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int32 if n < 1 << 31 else np.int64)
    rank[order] = starts + 1
    left = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while known < depth and len(left):
        at = order[left]
        group, after = rank[at], rank[np.minimum(at + known, n)]
        if 3 * bits <= 64:
            key = np.sort((group.astype(np.uint64) << np.uint64(bits) | after.astype(np.uint64)) << np.uint64(bits) | at.astype(np.uint64))
            at, pair = (key & low).astype(np.int64), key >> np.uint64(bits)
        else:
            by = np.lexsort((after, group))
            at, pair = at[by], group[by].astype(np.int64) * (n + 2) + after[by]
        order[left] = at
        fresh = np.append(True, pair[1:] != pair[:-1])
        rank[at] = np.maximum.accumulate(np.where(fresh, left, 0)) + 1
        left = left[~(fresh & np.append(fresh[1:], True))]
        known *= 2
    return order


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares ``length`` bytes with the one before it.

    A suffix's longest common prefix with any other is one with a neighbour in
    the order, and it shrinks by at most one byte from a place in the text to
    the next. So a place where it is short rules out all places shortly
    before it, and only the others are compared in full.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray((n + 1,), "<u8", padded.tobytes(), strides=(1,))

    def common(at: np.ndarray, most: int) -> np.ndarray:
        """Prefix that the suffixes ``at`` and just before these in the order share, up to ``most`` or a little more."""
        one, other = order[at], order[at - 1]
        found = np.zeros(len(at), np.int64)
        live = np.flatnonzero(at > 0)
        while len(live):
            a, b = one[live] + found[live], other[live] + found[live]
            room = n - np.maximum(a, b)
            unlike = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            same = np.where(unlike == 0, 8, np.bitwise_count((unlike & -unlike) - np.uint64(1)) // 8).astype(np.int64)
            found[live] += np.minimum(same, np.maximum(0, room))
            live = live[(same == 8) & (room >= 8) & (found[live] < most)]
        return found

    bits = max(0, (length // 2).bit_length() - 1)
    step = 1 << bits
    posts = np.flatnonzero(order & (step - 1) == step - 1)
    after = np.minimum(posts + 1, n - 1)
    need = length - step
    long = np.ones(n // step + 1, bool)
    long[order[posts] >> bits] = (common(posts, need) >= need) | ((common(after, need) >= need) & (after > posts))
    checked = np.flatnonzero(long[order >> bits])
    shared = np.zeros(n, bool)
    shared[checked] = common(checked, length) >= length
    return shared


def contains(text: np.ndarray, order: np.ndarray, other: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes at the places ``at`` in ``other`` begin one of the sorted suffixes ``order`` of ``text``.

    Binary search for all strings at once, eight bytes a step. The suffixes in
    ``order`` have ``length`` bytes or more.
    """
    words, asked = (np.ndarray((len(t) + length,), ">u8", np.append(t, np.zeros(length + 8, np.uint8)).tobytes(), strides=(1,)) for t in (text, other))

    def compare(places: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each suffix is smaller than its string, and whether it begins with it."""
        smaller, tied = np.zeros(len(places), bool), np.arange(len(places))
        for k in range(0, length, 8):
            beyond = np.uint64(8 * max(0, k + 8 - length))
            a, b = (w[i[tied] + k].astype(np.uint64) >> beyond for w, i in ((words, places), (asked, strings)))
            smaller[tied] = a < b
            tied = tied[a == b]
        same = np.zeros(len(places), bool)
        same[tied] = True
        return smaller, same

    if not len(order):
        return np.zeros(len(at), bool)
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        smaller, _ = compare(order[middle], at[live])
        low[live[smaller]], high[live[~smaller]] = middle[smaller] + 1, middle[~smaller]
    return (low < len(order)) & compare(order[np.minimum(low, len(order) - 1)], at)[1]


def hashes(text: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the rising ``lengths``, a 64-bit hash of that many bytes from each place on.

    It starts from up to eight bytes read as one number and doubles from there.
    Blocks of places go one after another, so that their numbers stay in the cache.
    """
    first = min(8, lengths[0])
    words = np.ndarray((len(text) + 1,), "<u8", np.append(text, np.zeros(8, np.uint8)).tobytes(), strides=(1,))
    done = [np.empty(max(0, len(text) - length + 1), np.uint64) for length in lengths]
    for at in range(0, len(done[0]), HASHED):
        to = min(at + HASHED + lengths[-1], len(text) + 1)
        h, known = (words[at : max(at, to - first)] << np.uint64(64 - 8 * first)) * MIX[0], first
        for length, out in zip(lengths, done):
            while known < length:
                step = min(known, length - known)
                mixed = h >> np.uint64(32)
                mixed ^= h
                h = mixed[: max(0, len(h) - step)] * MIX[1]
                h += mixed[step:] * MIX[2]
                h ^= h >> np.uint64(29)
                known += step
            here = out[at : at + HASHED]
            here[:] = h[: len(here)]
    return done


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    known = 1
    while known < width and len(values):
        step = min(known, width - known)
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
        known += step
    return values


def anchored(text: np.ndarray, length: int, anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of ``length`` bytes its anchor and its own hash.

    The anchor is the least hash of ``anchor`` bytes anywhere inside. Equal
    stretches have equal anchors, and neighbours mostly share theirs.
    """
    short, whole = hashes(text, min(anchor, length), length)
    return window_least(short, length - min(anchor, length) + 1), whole
