"""Polynomial hashes of many substrings of one byte string at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
# A fixed odd value for each byte.
VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        grown = [np.full(size, b, np.uint64) for b in (_BASE, _UNBASE)]
        for table in grown:
            table[0] = 1
            np.cumprod(table, out=table)
        _powers = grown[0], grown[1]
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, so that the smallest is a random one."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


class Hashes:
    """Hashes of substrings of ``data``, a uint8 or uint64 array."""

    def __init__(self, data: np.ndarray):
        values = VALUES[data] if data.dtype == np.uint8 else data
        power, self.back = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * power[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each data[start:end]; equal substrings have equal hashes wherever they stand."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hashes of all substrings of ``length`` (empty if the data is shorter)."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n] + np.uint64(length))


def _slide(best: np.ufunc, h: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``best``) of each ``width`` neighbours, from windows that double in width."""
    span = 1
    while span < width:
        step = min(span, width - span)
        h = best(h[:-step], h[step:])
        span += step
    return h


def window_minima(h: np.ndarray, width: int) -> np.ndarray:
    """Positions, ascending, whose hash is the smallest in any window of ``width`` neighbours.

    Which positions of a string are chosen depends on nothing but the windows
    around them, so equal strings of ``width`` hashes share a chosen position.
    """
    if len(h) < width:
        return np.zeros(0, np.int64)
    low = np.zeros(len(h) + width - 1, np.uint64)
    low[width - 1 : len(h)] = _slide(np.minimum, h, width)
    return np.flatnonzero(h == _slide(np.maximum, low, width))
