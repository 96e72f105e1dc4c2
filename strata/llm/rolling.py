"""Hashes of any part of a buffer, in constant time each."""

from __future__ import annotations

import numpy as np

from strata.llm.remembered import remembered

BASE = 0x9E3779B97F4A7C15
SIZE = 1 << 21


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64 and of its inverse."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        both.append(np.cumprod(out))
    return both[0], both[1]


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(BASE)
    return value ^ (value >> np.uint64(32))


class PartHashes:
    def __init__(self, data: np.ndarray):
        """``data``: the buffer's bytes."""
        size = SIZE
        while size <= len(data):
            size *= 2
        up, self.down = remembered(powers, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        """64-bit hashes of the parts that begin at ``start``."""
        return mixed((self.sums[start + length] - self.sums[start]) * self.down[start])
