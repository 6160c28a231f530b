"""Probabilities of several classes from one linear score per class, fitted to the exact
minimum of the penalised log-loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _probabilities(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    scores = x @ w.T
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _loss_sums(w: np.ndarray):
    """Per task: the log-loss, its slopes and its curvature at weights ``w``, end to end."""
    k, d = w.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, bend = 0.0, np.zeros((k, d)), np.zeros((k, d, k, d))
        for batch in batches:
            y, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack([*columns, np.ones(len(y))])
            p = _probabilities(x, w)
            loss -= np.log(np.maximum(p[np.arange(len(y)), y], 1e-300)).sum()
            slope += (p - np.eye(k)[y]).T @ x
            for a in range(k):
                for b in range(k):
                    bend[a, :, b] += (x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
        sums = np.concatenate(([loss], slope.ravel(), bend.ravel()))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(sums)), "total": sums})

    return run


def fit_classes(
    train: DataFrame, features: Sequence[str], label: str, classes: int, C: float = 1.0, tolerance: float = 1e-10,
) -> np.ndarray:
    """Weights (class, feature), the intercept last, that minimise C times the log-loss sum
    plus half the squared coefficients; intercepts are free. ``label`` counts from 0.

    Newton steps, each one pass that sums a few hundred numbers over the rows.
    """
    rows = train.select(F.col(label).cast("int"), *[F.col(c).cast("double") for c in features])
    d = len(features) + 1
    free = np.append(np.ones(d - 1), 0.0)  # what the penalty applies to

    def at(w: np.ndarray):
        sums = rows.mapInArrow(_loss_sums(w), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(1 + w.size + w.size**2)
        total[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        slope = C * total[1 : 1 + w.size] + (w * free).ravel()
        bend = C * total[1 + w.size :].reshape(w.size, w.size) + np.diag(np.tile(free, classes))
        return C * total[0] + (w**2 * free).sum() / 2, slope, bend

    w = np.zeros((classes, d))
    loss, slope, bend = at(w)
    for _ in range(100):
        # Adding one number to all intercepts changes nothing; the least step leaves it out.
        step = np.linalg.lstsq(bend, slope, rcond=1e-12)[0].reshape(w.shape)
        gain = float(slope @ step.ravel())
        if gain <= tolerance * max(loss, 1.0):
            return w - step
        size, tried = 1.0, at(w - step)
        while tried[0] > loss and size > 1e-6:
            size /= 2
            tried = at(w - size * step)
        w, (loss, slope, bend) = w - size * step, tried
    return w


def class_probabilities(features: Sequence[str], w: np.ndarray) -> list[Column]:
    """The probability of each class."""
    scores = [sum((F.col(f) * F.lit(float(v)) for f, v in zip(features, row)), F.lit(float(row[-1]))) for row in w]
    top = F.greatest(*scores)
    odds = [F.exp(s - top) for s in scores]
    return [o / sum(odds[1:], odds[0]) for o in odds]
