"""Clusters of points in the plane whose cost is close to the lowest possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 48  # cells per side that starting centres are searched on


def nearest(x: str, y: str, centres: np.ndarray) -> Column:
    """Number of the nearest centre, from 0; of equals, the lower."""
    gaps = [F.pow(F.col(x) - F.lit(float(a)), F.lit(2)) + F.pow(F.col(y) - F.lit(float(b)), F.lit(2)) for a, b in centres]
    least = F.least(*gaps) if len(gaps) > 1 else gaps[0]
    return F.coalesce(*[F.when(g == least, F.lit(i)) for i, g in enumerate(gaps)])


def _search(points: np.ndarray, weights: np.ndarray, k: int, tries: int = 200) -> np.ndarray:
    """The best centres of many starts on weighted points."""
    rng = np.random.default_rng(0)
    best, lowest = points[:k], np.inf
    for _ in range(tries):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:  # far points are likelier starts
            gap = ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) * weights
            if not gap.sum():
                break
            centres = np.vstack((centres, points[rng.choice(len(points), p=gap / gap.sum())]))
        cost = np.inf
        while True:
            gaps = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
            own = gaps.argmin(axis=1)
            new = float((gaps[np.arange(len(points)), own] * weights).sum())
            if new >= cost * (1 - 1e-9):
                break
            cost = new
            centres = np.array([
                np.average(points[own == c], axis=0, weights=weights[own == c]) if (own == c).any() else centres[c]
                for c in range(len(centres))
            ])
        if new < lowest:
            best, lowest = centres, new
    return best


def fit_clusters(df: DataFrame, x: str, y: str, k: int, rounds: int = 200) -> np.ndarray:
    """Centres of up to ``k`` clusters of the points (x, y); fewer where fewer differ.

    Points that share a cell of a fine grid start as one, which bounds what the search
    for good starts holds, and hardly changes the cost. The centres then move to the means
    of all their points until none of these changes its cluster.
    """
    span = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if span[0] is None:
        return np.zeros((0, 2))

    def cell(c: str, low: float, high: float) -> Column:
        return F.floor((F.col(c) - F.lit(low)) / F.lit((high - low) / GRID or 1.0))

    cells = df.groupBy(cell(x, *span[:2]).alias("i"), cell(y, *span[2:]).alias("j")).agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.count("*").alias("n")
    )
    # Few points are told apart exactly.
    few = df.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count("*").alias("n")).limit(GRID**2 + 1).toPandas()
    held = (few if len(few) <= GRID**2 else cells.toPandas()).sort_values(["x", "y"])
    centres = _search(held[["x", "y"]].to_numpy(), held["n"].to_numpy(float), min(k, len(held)))
    for _ in range(rounds):
        means = df.groupBy(nearest(x, y, centres).alias("c")).agg(F.avg(x).alias("x"), F.avg(y).alias("y")).toPandas()
        moved = centres.copy()
        moved[means["c"].to_numpy(int)] = means[["x", "y"]].to_numpy()
        if np.abs(moved - centres).max() <= 1e-12:
            break
        centres = moved
    return centres
