"""Hashing of words and shingles in NumPy, for code that runs inside Python workers."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark import cloudpickle

# Ship this code with the tasks, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLAB_BYTES = 4_000_000
MEMO_WORDS = 400_000


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def slabs(texts: list[bytes], limit: int = SLAB_BYTES) -> Iterator[slice]:
    """Consecutive runs of texts of about ``limit`` bytes, so that memory does not follow the batch."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(start, i)
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; shorter texts with words have one, of all their words."""
    k = min(k, len(hashes))
    if k == 0:
        return hashes
    out = hashes[: len(hashes) - k + 1].copy()
    for i in range(1, k):
        out = mix64(out) ^ hashes[i : len(hashes) - k + 1 + i]
    return mix64(out)
