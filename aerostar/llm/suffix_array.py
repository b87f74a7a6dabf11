"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Suffixes are classed as smaller (S) or larger (L) than the one that follows.
Leftmost-smaller suffixes (S after an L) are sorted first; one scan over the
buckets of first bytes then places all L suffixes and a second one all S
suffixes. Each scan handles a whole bucket at a time.
"""

from __future__ import annotations

import numpy as np

from aerostar.llm.words import RollingHash


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of the bytes ``t`` in order. The last byte must be 0 and no other may be."""
    smaller = np.ones(len(t), bool)
    change = np.flatnonzero(t[1:] != t[:-1])
    smaller[:-1] = np.repeat(t[change] < t[change + 1], np.diff(change, prepend=-1))
    leftmost = np.zeros(len(t), bool)
    leftmost[1:] = smaller[1:] & ~smaller[:-1]
    starts = np.flatnonzero(leftmost).astype(np.int32)
    by_byte = starts[np.argsort(t[starts], kind="stable")]
    if len(starts) > 1:
        array = _induce(t, smaller, by_byte)
        by_byte = _sort_leftmost(t, starts, array[leftmost[array]])
    return _induce(t, smaller, by_byte)


def _sort_leftmost(t: np.ndarray, starts: np.ndarray, by_substring: np.ndarray) -> np.ndarray:
    """Leftmost-smaller suffixes in full order, given their order up to the next such start.

    Substrings are named by rank. While names repeat, each is joined with the
    name that follows and ranked again, so every turn doubles what is compared.
    """
    ends = np.append(starts[1:] + 1, starts[-1] + 1)
    names = RollingHash(t).spans(starts, ends)
    place = np.searchsorted(starts, by_substring)
    rank = np.empty(len(starts), np.int64)
    rank[place] = np.cumsum(np.concatenate([[0], names[place[1:]] != names[place[:-1]]]))
    reach = 1
    while rank[place[-1]] < len(starts) - 1:
        after = np.zeros(len(starts), np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (len(starts) + 1) + after
        place = np.argsort(key, kind="stable")
        rank[place] = np.cumsum(np.concatenate([[0], key[place[1:]] != key[place[:-1]]]))
        reach *= 2
    return starts[place]


def _induce(t: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The array of all suffixes, given the leftmost-smaller ones in order."""
    size = np.bincount(t, minlength=256)
    low = np.cumsum(size) - size
    high = low + size
    out = np.empty(len(t), np.int32)
    edges = np.searchsorted(t[leftmost], np.arange(257))
    head, tail = low.copy(), high.copy()

    def place(found: np.ndarray, kind: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return
        first = t[before]
        order = np.argsort(first, kind="stable")
        n = np.bincount(first, minlength=256)
        nth = np.arange(len(before)) - np.repeat(np.cumsum(n) - n, n)
        first = first[order]
        if kind:
            out[tail[first] - 1 - nth] = before[order]
            tail[:] -= n
        else:
            out[head[first] + nth] = before[order]
            head[:] += n

    used = np.flatnonzero(size)
    for c in used:
        done = low[c]
        while done < head[c]:
            found, done = out[done : head[c]], head[c]
            place(found, False)
        place(leftmost[edges[c] : edges[c + 1]], False)
    for c in used[::-1]:
        done = high[c]
        while tail[c] < done:
            found, done = out[tail[c] : done][::-1], tail[c]
            place(found, True)
        place(out[low[c] : head[c]][::-1], True)
    out[0] = len(t) - 1
    return out


def permuted_common_prefixes(t: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in the array.

    Where both suffixes follow the same byte the value is one less than at the
    position before. Only the others are measured, by bisection on hashes.
    """
    before = np.empty(len(t), np.int64)
    before[array[0]] = -1
    before[array[1:]] = array[:-1]
    at = np.arange(len(t))
    measured = (before <= 0) | (at == 0)
    inner = np.flatnonzero(~measured)
    measured[inner] = t[inner - 1] != t[before[inner] - 1]
    a = np.flatnonzero(measured & (before >= 0))
    b = before[a]
    span = RollingHash(t)
    least, most = np.zeros(len(a), np.int64), len(t) - np.maximum(a, b)
    while len(open_ := np.flatnonzero(least < most)):
        x, y = a[open_], b[open_]
        # Short prefixes are tried first: most are short.
        step = np.minimum((least[open_] + most[open_] + 1) // 2, 2 * least[open_] + 8)
        same = span.spans(x, x + step) == span.spans(y, y + step)
        least[open_] = np.where(same, step, least[open_])
        most[open_] = np.where(same, most[open_], step - 1)
    value = np.zeros(len(t), np.int64)
    value[a] = least
    last = np.maximum.accumulate(np.where(measured, at, 0))
    return value[last] - (at - last)
