"""Hashes of any stretch of a byte array, and content-chosen anchors, in numpy."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    for _ in range(2):
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
    return values


class StretchHashes:
    """Hashes stretches of ``data`` by prefix sums; equal stretches hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = ((len(data) >> 20) + 1) << 20  # few sizes, so that powers are kept
        self.shift = _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        self.sums[1:] = data
        self.sums[1:] += np.uint64(1)
        self.sums[1:] *= _powers(_BASE, size)[: len(data)]
        np.cumsum(self.sums, out=self.sums)

    def every(self, length: int) -> np.ndarray:
        """The hash of each stretch of ``length``, by its start."""
        count = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:count]) * self.shift[:count])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values, by its first place."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, width: int, usable: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest of a usable window of ``width`` hashes.

    ``usable`` tells for each window's first place whether the window counts.
    Equal windows choose equal places, wherever they stand.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = np.where(usable[: len(hashes) - width + 1], sliding(hashes, width, np.minimum), np.uint64(0))
    # A place is chosen if the largest minimum among the windows that hold it is its own hash.
    edge = np.zeros(width - 1, np.uint64)
    best = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero((best == hashes) & (best > 0))
