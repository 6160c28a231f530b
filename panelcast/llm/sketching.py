"""Similarity sketches by rounds of hashed bin placement.

Every round throws all elements into the ``size`` bins with a fresh hash; a bin
keeps the smallest value of the first round that reached it. After ``size``
rounds, round ``size + j`` sends all elements to bin ``j``, so that no bin stays
empty. Two sets agree in a bin with probability equal to their Jaccard
similarity, and agreement over the bins is concentrated as for independent
minima, at the cost of about one sort for sets larger than the sketch.
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.shingles import mix

_STEP = np.uint64(0xD1342543DE82EF95)


def bin_bounds(size: int) -> np.ndarray:
    """First hash value of each bin when the 64-bit range is cut into equal bins."""
    return np.array([(j << 64) // size for j in range(size)] , np.uint64)


def sketch(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set given as sorted, well-mixed 64-bit hashes."""
    size, n = len(bounds), len(elements)
    out = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    placed = elements
    for r in range(2 * size):
        seed = np.uint64((r + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)
        if r:
            placed = np.sort(mix(elements + seed))
        if r < size:
            first = np.searchsorted(placed, bounds)
            last = np.append(first[1:], n)
            new = empty & (first < last)
            out[new] = placed[first[new]] ^ seed
            empty &= ~new
        elif empty[r - size]:
            out[r - size] = placed[0] ^ seed
            empty[r - size] = False
        if not empty.any():
            break
    return out


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive coordinates."""
    rows = coordinates.reshape(bands, -1)
    key = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
    for k in range(rows.shape[1]):
        key = mix(key ^ rows[:, k]) + _STEP
    return key
