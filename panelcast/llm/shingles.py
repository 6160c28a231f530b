"""Word shingles of whole texts as sorted 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased; a text
of fewer words than a shingle holds gives one shingle of all its words, and a
text without words gives none. Everything per document is vectorised.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """Hashes of words seen so far; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, hashes: WordHashes, size: int = 5) -> np.ndarray:
    """The distinct shingles of ``text``, hashed and sorted."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(ids))
    rolled = ids[: len(ids) - width + 1].copy()
    for k in range(1, width):
        rolled *= _ODD
        rolled += ids[k : len(ids) - width + 1 + k]
    out = np.sort(mix(rolled + np.uint64(width)))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
