"""Vectorised hashes of white-space separated words and of word shingles.

Works on the bytes of an Arrow string column, without a Python object per word.
A word is a run of bytes outside 0x20 and 0x09-0x0D.  Its hash is a polynomial
over random byte codes modulo 2**64: prefix sums give every word of a slice in a
few array operations, and an inverse power makes the hash independent of where
the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # text hashed at a time; a longer text is hashed alone
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                         0xE7037ED1A0B428DB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _byte_codes(lower: bool, punctuation: bool, controls: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
    codes = codes * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    in_word = np.ones(256, bool)
    in_word[[9, 10, 11, 12, 13, 32]] = False
    if not punctuation:
        in_word[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = False
    if not controls:
        in_word[[*range(32), 127]] = False
    return codes, in_word


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most SLICE_BYTES of text, or of one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def hash_words(column: pa.Array, lower: bool = False, punctuation: bool = True,
               controls: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices (first row, row after the last, hash of every word, its row counted from the first).

    Null texts have no words.  ``lower`` folds A-Z to a-z; without
    ``punctuation`` or ``controls`` the punctuation or control characters of ASCII
    part words as white space does.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    codes, in_word = _byte_codes(lower, punctuation, controls)
    for first, last in _slices(offsets):
        text = data[offsets[first]: offsets[last]]
        n = len(text)
        if not n:
            yield first, last, np.zeros(0, np.uint64), np.zeros(0, np.int64)
            continue
        starts_at = offsets[first: last + 1] - offsets[first]
        inside = in_word[text]
        breaks = np.zeros(n + 1, bool)
        breaks[starts_at] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | breaks[1:n]
        ends[:-1] &= ~inside[1:] | breaks[1:n]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        up, down = _powers(max(SLICE_BYTES, n))
        sums = np.cumsum(np.where(inside, codes[text], np.uint64(0)) * up[:n], dtype=np.uint64)
        before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
        words = mix((sums[end] - before) * down[begin] + (end - begin).astype(np.uint64))
        yield first, last, words, np.searchsorted(starts_at, begin, "right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every ``size``-word window; a row with fewer words gives its whole sequence as one."""
    n = len(words)
    if not n:
        return words, rows
    total = max(n - size + 1, 0)
    hashed = np.zeros(total, np.uint64)
    for k in range(size):
        hashed += mix(words[k: k + total] + np.uint64(k)) * _MULTIPLIERS[k % 5]
    whole = rows[:total] == rows[size - 1:] if total else np.zeros(0, bool)
    heads = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    counts = np.diff(np.r_[heads, n])
    short = np.flatnonzero(counts < size)
    few = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        few[has] += mix(words[heads[short[has]] + k] + np.uint64(k)) * _MULTIPLIERS[k % 5]
    out = np.r_[mix(hashed[whole]), mix(few + counts[short].astype(np.uint64))]
    of = np.r_[rows[:total][whole], rows[heads[short]]]
    order = np.argsort(of, kind="stable")
    return out[order], of[order]


def distinct_per_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, value) pairs, by row and then value."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[keep], rows[keep]
