"""Hashing all words of a text at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_11).integers(0, 2**64, 258, dtype=np.uint64)
# A random number for each byte; A-Z have those of a-z.
_LETTER = _RANDOM[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_BASE = _RANDOM[256] | np.uint64(5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class StretchHasher:
    """Hashes stretches of a text as polynomials over their bytes; keeps the powers that it needs again."""

    def __init__(self, letters: np.ndarray = _RANDOM[:256]):
        self.letters = letters
        self.up = self.down = np.zeros(0, np.uint64)

    def hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data`` from each start up to its end."""
        if len(data) > len(self.up):
            n = max(len(data), 1 << 16)
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], dtype=np.uint64, out=total[1:])
        return mixed((total[end] - total[start]) * self.down[start])


class WordHasher(StretchHasher):
    """Hashes words: what white space separates, with A-Z as a-z."""

    def __init__(self):
        super().__init__(_LETTER)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """64-bit hashes of the words in the bytes of a UTF-8 text, and where each starts and ends."""
        edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
        start, end = edge[::2], edge[1::2]
        if not len(start):
            return np.zeros(0, np.uint64), start, end
        return self.hashes(data, start, end), start, end
