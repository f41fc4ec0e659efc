"""Words and word n-grams of whole Arrow text columns as 64-bit hashes.

The text operators compare words, not strings: a batch's UTF-8 bytes are cut into
words and hashed with a few vectorized passes, so a task holds one slice of texts at
a time and never builds a Python string per word.

A sequence hashes to the sum of ``value[i] * BASE**i`` modulo 2**64, taken from one
running sum and moved back to position 0 by the inverse power, then scrambled. The
same rule turns bytes into word hashes and word hashes into n-gram hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 17

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _powers[base]
    if len(known) < n:
        grown = np.full(max(n, 2 * len(known)), base, np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the public MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def running_sum(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values in ``[start, end)``, equal for equal spans wherever they stand."""
    raw = (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]
    return scramble(raw + (end - start).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive values; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = running_sum(words)
    return scramble((sums[n:] - sums[:count]) * powers(INVERSE, count) + np.uint64(n))


class Alphabet(NamedTuple):
    """Value of each byte inside a word (0 for separators)."""

    values: np.ndarray

    @classmethod
    def of(cls, separators: list[int], lower: bool) -> Alphabet:
        values = np.arange(1, 257, dtype=np.uint64)
        if lower:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        values[separators] = 0
        return cls(values)


_SPACES = [0x20, *range(0x09, 0x0E)]
_NOT_ALNUM = [b for b in range(0x80) if not chr(b).isalnum()]

#: Words between white space, as written.
SPACED = Alphabet.of(_SPACES, lower=False)
#: Words between white space, A-Z in lower case.
SPACED_LOWER = Alphabet.of(_SPACES, lower=True)
#: Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case.
ALNUM_LOWER = Alphabet.of(_NOT_ALNUM, lower=True)


class Words(NamedTuple):
    """One text's words: hashes, and byte offsets into ``data``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its rows' offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer text stands alone."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1
        hi = min(max(hi, lo + 1), len(offsets) - 1)
        yield lo, hi
        lo = hi


def iter_characters(column: pa.Array) -> Iterator[np.ndarray]:
    """The code points of each row of a string column; broken UTF-8 reads as U+FFFD."""
    data, offsets = text_bytes(column)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = data[a:b].tobytes().decode("utf-8", "replace")
        yield np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def iter_words(column: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """The words of each row of a string column, in row order."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets):
        part = data[offsets[lo]:offsets[hi]]
        cuts = offsets[lo:hi + 1] - offsets[lo]
        values = alphabet.values[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = values != 0
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        joints = cuts[1:-1][inside[cuts[1:-1]] & inside[cuts[1:-1] + 1]]
        opens[joints] = closes[joints] = True
        start, end = np.flatnonzero(opens), np.flatnonzero(closes)
        hashes = span_hashes(running_sum(values), start, end)
        rows = np.searchsorted(start, cuts)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield Words(hashes[a:b], start[a:b], end[a:b], part)
