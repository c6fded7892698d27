"""Word hashes as numpy arrays, the same in every process."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing


REMEMBERED = 200_000  # words whose hashes a process keeps before it starts anew


class _Known(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code = xxh3_64_intdigest(word)
        return code


_KNOWN = _Known()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_KNOWN.__getitem__, words), dtype=np.uint64, count=len(words))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different numbers of ``x``, sorted."""
    x = np.sort(x)
    new = np.ones(len(x), dtype=bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring words."""
    n = len(hashes) - width + 1
    code = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(width if n > 0 else 0):
        code = code * STEP + hashes[i:i + n]
    return mixed(code)
