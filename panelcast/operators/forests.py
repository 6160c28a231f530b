"""Random forests of few features, grown on groups of alike rows.

Trees see features only as bins, so rows that share all bins and the label are the same to
them. The rows are counted once per such group. Drawing rows with replacement then means
to draw, for every tree, how often each group's rows come up: a Poisson number around their
count. Each tree grows in a task of its own, and its work doesn't grow with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param.shared import HasProbabilityCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE = "tree int, node int, feature int, cut int, below int, gain double, value array<double>"


def grow(bins: np.ndarray, weight: np.ndarray, sums: np.ndarray, depth: int, tried: int, rng: np.random.Generator) -> pd.DataFrame:
    """One tree, a level at a time. ``sums`` holds what a node's value averages, times the weight:
    the label, or a 1 for the row's class. The best split leaves the least squared error, which
    for classes is the Gini impurity. Rows in a bin up to ``cut`` go to node ``below``, others to
    the next; a leaf leads to itself."""
    width, d = int(bins.max()) + 1, bins.shape[1]
    first, node, levels = 0, np.zeros(len(bins), int), []
    for level in range(depth + 1):
        m = int(node.max()) + 1
        parts = np.column_stack([weight, sums])
        total = np.column_stack([np.bincount(node, p, m) for p in parts.T])
        found = pd.DataFrame({"node": first + np.arange(m), "feature": 0, "cut": width, "below": first + np.arange(m), "gain": 0.0})
        found["value"] = list(total[:, 1:] / total[:, :1])
        levels.append(found)
        if level == depth:
            break
        own = (total[:, 1:] ** 2).sum(1) / total[:, 0]
        gains = np.empty((m, d, width))
        for f in range(d):
            left = np.stack([np.bincount(node * width + bins[:, f], p, m * width).reshape(m, width) for p in parts.T], 2).cumsum(1)
            right = total[:, None] - left
            both = (left[..., 0] > 0.5) & (right[..., 0] > 0.5)  # weights are whole numbers
            score = sum((s[..., 1:] ** 2).sum(2) / np.maximum(s[..., 0], 0.5) for s in (left, right))
            gains[:, f] = np.where(both, score - own[:, None], 0)
        if tried < d:
            gains[rng.random((m, d)).argsort(1) >= tried] = 0
        best = gains.reshape(m, -1).argmax(1)
        gain = gains.reshape(m, -1)[np.arange(m), best]
        split = gain > 1e-9 * np.maximum(own, 1e-9)
        if not split.any():
            break
        feature, cut, child = best // width, best % width, 2 * (np.cumsum(split) - 1)
        first += m
        found.loc[split, "feature"], found.loc[split, "cut"] = feature[split], cut[split]
        found.loc[split, "below"], found.loc[split, "gain"] = first + child[split], gain[split]
        on = split[node]
        bins, weight, sums, node = bins[on], weight[on], sums[on], node[on]
        node = child[node] + (bins[np.arange(len(bins)), feature[node]] > cut[node])
    return pd.concat(levels)


def leaves(x: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` comes to from the node ``at``, its last axis being the rows."""
    while True:
        after = below[at] + (x[np.arange(len(x)), feature[at]] > cut[at])
        if (after == at).all():
            return at
        at = after


def mean_value(values: np.ndarray) -> np.ndarray:
    return values.mean(0)


class Forest(Transformer, HasProbabilityCol):
    """What ``combine`` makes of the trees' values (tree, row, value), as ``prediction``; for
    classes the most probable one, and ``probability``. Features gain importance by their share
    in each tree or, if not ``alike_trees``, in all trees together."""

    def __init__(
        self, nodes: pd.DataFrame, bins: list[str], classes: int,
        combine: Callable[[np.ndarray], np.ndarray] = mean_value, alike_trees: bool = True,
    ):
        super().__init__()
        nodes = nodes.sort_values(["tree", "node"])
        roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        start = np.repeat(roots, np.diff([*roots, len(nodes)]))
        self.bins, self.numClasses, self._combine = bins, classes, combine
        self._roots, self._feature, self._cut = roots, nodes["feature"].to_numpy(), nodes["cut"].to_numpy()
        self._below, self._value = start + nodes["below"].to_numpy(), np.vstack(nodes["value"])
        gains = nodes.pivot_table(index="tree", columns="feature", values="gain", aggfunc="sum", fill_value=0.0)
        gains = gains.reindex(columns=range(len(bins)), fill_value=0.0).to_numpy()
        total = gains.sum(1, keepdims=True) if alike_trees else np.ones((len(gains), 1))
        shares = np.divide(gains, total, out=np.zeros_like(gains), where=total > 0).sum(0)
        self.featureImportances: DenseVector = Vectors.dense(shares / (shares.sum() or 1))

    def _transform(self, df: DataFrame) -> DataFrame:
        roots, feature, cut, below, value = self._roots, self._feature, self._cut, self._below, self._value
        combine = self._combine

        @F.pandas_udf("array<double>")
        def combined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for rows in parts:
                x, place = np.unique(rows.to_numpy(int), axis=0, return_inverse=True)
                at = leaves(x, np.repeat(roots[:, None], len(x), 1), feature, cut, below)
                yield pd.Series(list(combine(value[at])[place.ravel()]))

        scored = df.withColumn("_combined", combined(F.struct(*self.bins)))
        if not self.numClasses:
            return scored.withColumn("prediction", F.col("_combined")[0]).drop("_combined")
        best = F.array_position("_combined", F.array_max("_combined")) - 1
        return scored.withColumns({"probability": array_to_vector("_combined"), "prediction": best.cast("double")}).drop("_combined")


def fit_forest(alike: DataFrame, bins: list[str], label: str, count: str, classes: int, trees: int, depth: int, seed: int) -> Forest:
    """``alike`` has one row per group: its bins, label and number of rows. ``classes`` is 0 for a
    number as label. Classes try the square root of the feature count per split, numbers all."""
    tried = int(np.ceil(len(bins) ** 0.5)) if classes else len(bins)

    def tree(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values([*bins, label])  # the same draws in every run
        rng = np.random.default_rng([seed, int(key[0])])
        drawn = rng.poisson(groups[count]).astype(float)
        if not drawn.any():  # a draw of few rows can come out empty
            drawn = groups[count].to_numpy(float)
        groups, drawn = groups[drawn > 0], drawn[drawn > 0]
        y = groups[label].to_numpy(float)
        sums = drawn[:, None] * (y[:, None] == np.arange(classes) if classes else y[:, None])
        return grow(groups[bins].to_numpy(int), drawn, sums, depth, tried, rng).assign(tree=key[0])[[c.split()[0] for c in NODE.split(", ")]]

    every = alike.crossJoin(F.broadcast(alike.sparkSession.range(trees).withColumnRenamed("id", "tree")))
    return Forest(every.groupBy("tree").applyInPandas(tree, NODE).toPandas(), bins, classes)
