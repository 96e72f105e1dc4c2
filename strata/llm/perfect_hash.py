"""Minimal perfect hashing: every stored key has its own number from 0 on.

Keys are thrown into a bit array; those that fall alone keep their place, the others
are thrown into the next, smaller one.  A key's number is the count of bits before its
own, so the tables take under a byte a key.  Keys are stored too, in the order of
their numbers: a word that is no key also falls somewhere, and only its text tells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strata.llm.rolling import mixed

SPREAD, MOST_LEVELS = 1.6, 24
STEP = 0xA24BAED4963EE407


def hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes, equal to Spark's ``xxhash64`` of the same bytes."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))


class PerfectHash:
    def __init__(self, keys: list[bytes]):
        """``keys`` must be distinct."""
        values, left = hashes(keys), np.arange(len(keys))
        number, taken, self.levels = np.empty(len(keys), np.int64), 0, []
        while len(left) and len(self.levels) < MOST_LEVELS:
            size = 64 * (int(SPREAD * len(left)) // 64 + 1)
            place = self._places(values[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            bits = np.zeros(size, np.uint8)
            bits[place[alone]] = 1
            words = np.packbits(bits, bitorder="little").view("<u8").astype(np.uint64)
            before = taken + np.append(0, np.cumsum(np.bitwise_count(words).astype(np.int64)))[:-1]
            self.levels.append((size, words, before))
            number[left[alone]] = taken + np.cumsum(bits)[place[alone]] - 1
            taken, left = taken + int(alone.sum()), left[~alone]
        self.rest = {keys[i]: taken + n for n, i in enumerate(left)}  # equal hashes, if there are any
        number[left] = taken + np.arange(len(left))
        self.keys = pa.array(keys, pa.large_binary()).take(pa.array(np.argsort(number)))

    @staticmethod
    def _places(values: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(values + np.uint64((level + 1) * STEP & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, words: list[bytes], values: np.ndarray) -> np.ndarray:
        """The number of each word, whose hashes are ``values``, or -1 if it is no key."""
        found, open_ = np.full(len(words), -1, np.int64), np.arange(len(words))
        for level, (size, bits, before) in enumerate(self.levels):
            place = self._places(values[open_], level, size)
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            rank = before[place >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = rank[hit]
            open_ = open_[~hit]
        if len(words) and len(self.keys):
            stored = self.keys.take(pa.array(np.maximum(found, 0)))
            found[~pc.equal(stored, pa.array(words, pa.large_binary())).to_numpy(zero_copy_only=False)] = -1
        if self.rest:
            for i in np.flatnonzero(found < 0):
                found[i] = self.rest.get(words[i], -1)
        return found
