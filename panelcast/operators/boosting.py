"""Boosted trees of few features, grown on groups of alike rows.

Each tree is fitted to what the trees before it leave, so they grow one after another. To
them, rows that share all bins are the same. A task therefore holds one row per such group,
with its number of rows and mean label, and its work doesn't grow with the rows. Several
classes have an ensemble and a task each, against the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.forests import NODE, Forest, grow, leaves


def total_value(values: np.ndarray) -> np.ndarray:
    return values.sum(0)


def chance(total: np.ndarray) -> np.ndarray:
    """The probability whose log-odds are twice ``total``."""
    return 1 / (1 + np.exp(-2 * np.clip(total, -300, 300)))


def class_chances(values: np.ndarray) -> np.ndarray:
    """One probability per class; those of several classes are scaled to sum to 1."""
    p = chance(values.sum(0))
    return np.hstack([1 - p, p]) if p.shape[1] == 1 else p / p.sum(1, keepdims=True)


def fit_boosted(alike: DataFrame, bins: list[str], label: str, count: str, classes: int, trees: int, depth: int, rate: float) -> Forest:
    """``alike`` has rows of bins, label and number of rows. ``classes`` is 0 for a number as label.

    The first tree is fitted to the labels (classes: 1 or -1) and counts in full. The others
    follow the slope of the squared error or log-loss, and count ``rate`` times.
    """
    ensembles = classes if classes > 2 else 1

    def boost(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(bins)  # the same sums in every run
        x, n, y = groups[bins].to_numpy(int), groups["_rows"].to_numpy(float), groups["_mean"].to_numpy(float)
        total, rest, found = np.zeros(len(x)), 2 * y - 1 if classes else y, []
        for i in range(trees):
            tree = grow(x, n, (n * rest)[:, None], depth, len(bins), np.random.default_rng(0))
            value = np.vstack(tree["value"])[:, 0] * (rate if i else 1.0)
            total += value[leaves(x, np.zeros(len(x), int), *(tree[c].to_numpy() for c in ("feature", "cut", "below")))]
            rest = 4 * (y - chance(total)) if classes else 2 * (y - total)
            # Only its own class's value, so that the sum over all trees has one per class.
            tree["value"] = list(value[:, None] * (np.arange(ensembles) == key[0]))
            found.append(tree.assign(tree=int(key[0]) * trees + i))
        return pd.concat(found)[[c.split()[0] for c in NODE.split(", ")]]

    ensemble = F.broadcast(alike.sparkSession.range(ensembles).withColumnRenamed("id", "_ensemble"))
    own = F.col("_ensemble") if ensembles > 1 else F.lit(1)
    y = (F.col(label) == own).cast("double") if classes else F.col(label)
    groups = alike.crossJoin(ensemble).groupBy("_ensemble", *[F.col(b).cast("short").alias(b) for b in bins]).agg(
        F.sum(count).alias("_rows"), (F.sum(y * F.col(count)) / F.sum(count)).alias("_mean"),
    )
    nodes = groups.groupBy("_ensemble").applyInPandas(boost, NODE).toPandas()
    return Forest(nodes, bins, classes, class_chances if classes else total_value, alike_trees=False)
