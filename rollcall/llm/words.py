"""Hashes of the words of a text, and of runs of words, without a loop over them.

Words are runs of bytes other than ASCII white space. Hashes are 64-bit and the
same on every machine.
"""

from __future__ import annotations

import numpy as np

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits evenly (a bijection on 64-bit numbers)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(max(count - 1, 0), base, np.uint64), dtype=np.uint64)))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    space = np.ones(len(data) + 2, bool)
    np.less_equal(data, 32, out=space[1:-1])
    space[1:-1] &= (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[inside + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * _powers(_BYTE_BASE, int(lengths.max()))[inside], first))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    # Differences of running sums, each divided by the power that its first word has.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(_WORD_BASE, len(words)), dtype=np.uint64)))
    return mix((sums[size:] - sums[:count]) * _powers(pow(_WORD_BASE, -1, 1 << 64), count))


def hashed_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return word_hashes(data, *word_bounds(data))


def shingles(text: str, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    words = hashed_words(text)
    return run_hashes(words, min(size, len(words))) if len(words) else words
