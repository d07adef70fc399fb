"""Vectorised hashes of substrings and words over a buffer of UTF-8 bytes.

The hash of ``buffer[i:j]`` is a polynomial in an odd base modulo 2^64, read from prefix sums. Equal
substrings hash alike wherever they stand, so a whole batch of texts needs only a few array passes.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, value, dtype=np.uint64) for value in (BASE, pow(BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Substrings:
    """Hashes of any substrings of one buffer."""

    def __init__(self, buffer: np.ndarray):
        size = 1 << max(16, int(len(buffer)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[buffer] * up[: len(buffer)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` bytes that starts at each position."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def joined(texts: list[bytes], separator: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One buffer of all texts, with the start and end of each."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.concatenate(([0], np.cumsum(sizes + len(separator))))[:-1]
    return np.frombuffer(separator.join(texts), dtype=np.uint8), starts, starts + sizes


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the number of words of each text."""
    buffer, starts, _ = joined(texts, b"\n")
    if not len(buffer):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    space = np.concatenate(([True], _SPACE[buffer], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    begins, ends = edges[0::2], edges[1::2]
    counts = np.diff(np.searchsorted(begins, np.append(starts, len(buffer) + 1)))
    return Substrings(buffer).hashes(begins, ends), counts


def in_batches(rows, size, limit: int):
    """Consecutive slices of ``rows`` whose summed ``size`` stays near ``limit``; a larger row stands alone."""
    batch, total = [], 0
    for row in rows:
        n = size(row)
        if batch and total + n > limit:
            yield batch
            batch, total = [], 0
        batch.append(row)
        total += n
    if batch:
        yield batch
