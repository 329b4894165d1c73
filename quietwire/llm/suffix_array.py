"""Suffix arrays by induced sorting, vectorised with numpy.

Suffixes are classified as smaller (S) or larger (L) than their successor.  The
leftmost S suffixes of each run are sorted first; all others follow from them in two
linear passes, bucket by bucket.  A pass handles all entries of a bucket at once, so
its cost is a few array operations per byte value and not a Python step per suffix.

Suffixes are told apart up to a given depth, which is all that a search for repeats
of a fixed length needs.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # of polynomial hashes


def _types(s: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than its successor; the last one counts as smaller."""
    step = np.sign(np.diff(s.astype(np.int32)))
    known = np.append(np.flatnonzero(step), len(step))
    step = np.append(step, 1)
    return step[known[np.searchsorted(known, np.arange(len(s)))]] > 0


def _induce(s: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the leftmost S suffixes in order."""
    n, letters = len(s), int(s.max()) + 1
    counts = np.bincount(s, minlength=letters)
    begin = np.cumsum(counts) - counts
    larger = np.bincount(s[~small], minlength=letters)  # L suffixes come first in each bucket
    sa = np.full(n, -1, dtype=np.int64)
    seeds = np.split(leftmost, np.cumsum(np.bincount(s[leftmost], minlength=letters))[:-1])

    def place(found: np.ndarray, free: np.ndarray, direction: int) -> None:
        """Put suffixes into the free slots of their buckets, keeping their order."""
        chars = s[found]
        order = np.argsort(chars, kind="stable")
        chars, found = chars[order], found[order]
        cuts = np.flatnonzero(np.diff(chars, prepend=-1))
        sizes = np.diff(np.append(cuts, len(chars)))
        rank = np.arange(len(chars)) - np.repeat(cuts, sizes)
        sa[free[chars] + direction * rank] = found
        free[chars[cuts]] += direction * sizes

    s = s.astype(np.int16)
    free = begin.copy()
    for c in np.flatnonzero(counts):
        done = begin[c]
        while done < free[c]:  # entries may add to their own bucket
            wave = sa[done:free[c]]
            done = free[c]
            before = wave[wave > 0] - 1
            before = before[~small[before]]
            if len(before):
                place(before, free, 1)
        before = seeds[c][seeds[c] > 0] - 1
        if len(before):
            place(before, free, 1)

    free = begin + counts - 1
    for c in np.flatnonzero(counts)[::-1]:
        if c == 0:
            sa[0] = n - 1  # the end
            break
        done = begin[c] + counts[c] - 1
        while done > free[c]:
            wave = sa[free[c] + 1:done + 1][::-1]
            done = free[c]
            before = wave[wave > 0] - 1
            before = before[small[before]]
            if len(before):
                place(before, free, -1)
        wave = sa[begin[c]:begin[c] + larger[c]][::-1]
        before = wave[wave > 0] - 1
        before = before[small[before]]
        if len(before):
            place(before, free, -1)
    return sa


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``s``, sorted by their first ``depth`` values at least.

    ``s`` holds small integers and ends with its only 0.
    """
    small = _types(s)
    first = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    # Any order of the leftmost S suffixes within a bucket sorts the pieces between them.
    rough = _induce(s, small, first[np.argsort(s[first], kind="stable")])
    is_first = np.zeros(len(s), dtype=bool)
    is_first[first] = True
    pieces = rough[is_first[rough]]

    # Name the pieces: equal names for equal pieces, compared by length and a hash of their values.
    end = np.append(first[1:], first[-1:])
    power, inverse = (_powers(base, len(s)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    total = np.zeros(len(s) + 1, dtype=np.uint64)
    np.cumsum((s.astype(np.uint64) + np.uint64(1)) * power, out=total[1:])
    number = np.searchsorted(first, pieces)
    prints = (total[end[number] + 1] - total[pieces]) * inverse[pieces]
    length = end[number] - pieces
    name = np.empty(len(first), dtype=np.int64)
    name[number] = np.cumsum(np.concatenate([[True], (prints[1:] != prints[:-1]) | (length[1:] != length[:-1])]))

    # Sort sequences of pieces recursively: names of pairs, of pairs of pairs, ...
    covered = 1
    while name.max() < len(name) and covered < depth // 2 + 1:  # a piece moves on by two values at least
        after = np.concatenate([name[covered:], np.zeros(min(covered, len(name)), dtype=np.int64)])[:len(name)]
        pair = name * (len(name) + 1) + after
        order = np.argsort(pair, kind="stable")
        name[order] = np.cumsum(np.concatenate([[True], np.diff(pair[order]) != 0]))
        covered *= 2
    return _induce(s, small, first[np.argsort(name, kind="stable")])


def repeats_previous(s: np.ndarray, sa: np.ndarray, length: int) -> np.ndarray:
    """Per suffix in text order: are its first ``length`` values those of its predecessor in ``sa``?

    These are the permuted common prefixes, cut at ``length`` (8 or more).
    """
    n = len(s)
    words = np.zeros(n + length, dtype=np.uint64)
    padded = np.concatenate([s.astype(np.uint64), np.zeros(length + 8, dtype=np.uint64)])
    for i in range(7):  # values take up to nine bits
        words |= padded[i:n + length + i] << np.uint64(9 * i)
    previous = np.full(n, -1, dtype=np.int64)
    previous[sa[1:]] = sa[:-1]
    at = np.flatnonzero((previous >= 0))
    for offset in [*range(0, length - 7, 7), length - 7]:
        at = at[words[at + offset] == words[previous[at] + offset]]
    same = np.zeros(n, dtype=bool)
    same[at] = True
    return same
