"""A minimal perfect hash over a fixed key set, with fingerprints that reject other keys.

Keys that fall alone into a slot of a level's bit array stay there; the others go on to
the next, smaller level.  A key's position is the number of set bits before its own, so
n keys take the positions 0 to n-1.  Every 64 bits are stored with the number of set bits
before them, so a lookup reads one such word per level, however many keys there are.
"""

from __future__ import annotations

import numpy as np

from hopcart.llm.wordhash import mix

_ROOM = 1.6  # bits per key of a level
_WORD = np.dtype([("bits", "<u8"), ("before", "<u4")])


def _slots(hashed: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashed + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """Level sizes in bits and the words of all levels, for distinct 64-bit ``keys``."""
    left, sizes, bits = mix(keys.astype(np.uint64)), [], []
    if not len(left):
        return [], b""
    while len(left):
        size = max(int(len(left) * _ROOM), 2)
        slots = _slots(left, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[slots]]
    flags = np.concatenate([*bits, np.zeros(-sum(sizes) % 64, bool)])
    words = np.zeros(len(flags) // 64, _WORD)
    words["bits"] = np.packbits(flags, bitorder="little").view("<u8")
    counts = np.bitwise_count(words["bits"])
    words["before"] = np.cumsum(counts, dtype=np.int64) - counts
    return sizes, words.tobytes()


def find(keys: np.ndarray, sizes: list[int], words: bytes) -> np.ndarray:
    """Position of each key; -1, or the position of some other key, for keys outside the set."""
    words = np.frombuffer(words, _WORD)
    found = np.full(len(keys), -1, np.int64)
    hashed, open_, start = mix(keys.astype(np.uint64)), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + _slots(hashed[open_], level, size)
        word, bit = words[at >> 6], (at & 63).astype(np.uint64)
        hit = (word["bits"] >> bit & np.uint64(1)).astype(bool)
        lower = word["bits"] & ((np.uint64(1) << bit) - np.uint64(1))
        found[open_[hit]] = (word["before"] + np.bitwise_count(lower))[hit]
        open_, start = open_[~hit], start + size
    return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(mix(keys.astype(np.uint64)) ^ np.uint64(0xD1B54A32D192ED03)) >> np.uint64(32)).astype("<u4")
