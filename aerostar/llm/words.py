"""Words and 64-bit word hashes of whole batches of texts, computed in numpy.

A word is a run of bytes other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Hashes depend only on the
word's bytes, with A-Z lower-cased unless asked otherwise, so they agree
between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = " \t\n\x0b\x0c\r"

_BLANK = np.zeros(256, bool)
_BLANK[[ord(c) for c in BLANKS]] = True

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 20


def _byte_values(seed: int, fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_FOLDED = _byte_values(7, fold_case=True)
_EXACT = _byte_values(11, fold_case=False)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, ()  # each worker grows its own

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            steps = np.ones(max(n + 1, _BLOCK + 1), np.uint64)
            steps[1:] = np.uint64(_BASE)
            self.up = np.cumprod(steps)
            steps[1:] = np.uint64(pow(_BASE, -1, 2**64))
            self.down = np.cumprod(steps)
        return self.up, self.down


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Hashes of any substrings of one byte array after a single pass over it."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        up, self.down = _POWERS.upto(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each substring [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each substring of ``width`` bytes, in order of its start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's start in them (one more entry than rows); NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in slices of about ``most_bytes`` of text; a longer text has a slice of its own.

    Arrays made from a slice are small enough to be reused from memory at
    hand, which takes a fraction of the time that fresh pages do.
    """
    for batch in batches:
        if batch.num_rows:
            lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
            part = np.cumsum(lengths, dtype=np.int64) // most_bytes
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                yield batch.slice(low, high - low)


def word_spans(data: np.ndarray, offsets: np.ndarray, longest: int | None = None, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, in order; words of more than ``longest`` bytes are cut into pieces.

    Hashing works through blocks of about a megabyte, so memory stays a small
    multiple of the text whatever its length.
    """
    word = ~_BLANK[data]
    joined = np.concatenate([[False], word[:-1]])[: len(data)]
    joined[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(word & ~joined)
    ends = np.flatnonzero(word & ~np.concatenate([(word & joined)[1:], [False]])[: len(data)]) + 1
    if longest and len(starts) and (ends - starts).max() > longest:
        pieces = -(-(ends - starts) // longest)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, ends = np.repeat(starts, pieces) + nth * longest, np.repeat(ends, pieces)
        ends = np.minimum(ends, starts + longest)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, low + _BLOCK)))
        span = RollingHash(data[low : ends[last - 1]], fold_case=fold_case)
        out[first:last] = span.spans(starts[first:last] - low, ends[first:last] - low)
        first = last
    return starts, ends, out


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each row's first word among them (one more entry than rows)."""
    starts, _, out = word_spans(data, offsets, fold_case=fold_case)
    return out, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` consecutive words; fewer words form one run, no words none."""
    width = min(width, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    out = np.full(n, np.uint64(width))
    for i in range(width):
        out = mix(out ^ words[i : i + n]) + np.uint64(_BASE)
    return out
