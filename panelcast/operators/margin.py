"""A linear maximum-margin classifier, fitted to its exact minimum.

Minimises |w|^2 / 2 + C * sum max(0, 1 - s (w.x + b)) with s = 1 or -1 and b free.
The hinge is rounded off over a shrinking width, which lets Newton steps converge in
a few passes; each pass sums a handful of numbers over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each width is a third of the last, so that the last minimum is a near start.
WIDTHS = tuple(10 / 3**k for k in range(10))
STEPS = tuple(0.25**k for k in range(10))


def margin(features: Sequence[str], w: Sequence[float]) -> Column:
    """w.x + b; the last weight is b."""
    return sum((F.col(c) * F.lit(float(v)) for c, v in zip(features, w)), F.lit(float(w[-1])))


def fit_margin(
    train: DataFrame, features: Sequence[str], label: str, C: float = 1.0, tolerance: float = 1e-6,
) -> np.ndarray:
    """Weights of ``features`` and the intercept; ``label`` is 1 or another number."""
    x = [*features, "_one"]
    rows = train.select(*features, F.lit(1.0).alias("_one"), F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("_s"))
    d = len(x)
    penalty = np.diag([1.0] * (d - 1) + [1e-9])
    w = np.zeros(d)
    for width in WIDTHS:
        def loss(short: Column) -> Column:
            return F.when(short <= 0, 0.0).when(short < width, short * short / (2 * width)).otherwise(short - width / 2)

        for _ in range(50):
            short = 1 - F.col("_s") * margin(features, w)
            slope = F.when(short <= 0, 0.0).otherwise(F.least(short / width, F.lit(1.0)))
            bend = F.when((short > 0) & (short < width), 1 / width).otherwise(0.0)
            sums = [F.sum(-slope * F.col("_s") * F.col(c)) for c in x]
            sums += [F.sum(bend * F.col(x[i]) * F.col(x[j])) for i in range(d) for j in range(i, d)]
            got = np.array([v or 0.0 for v in rows.agg(*sums).first()])
            gradient, hessian = penalty @ w + C * got[:d], np.zeros((d, d))
            hessian[np.triu_indices(d)] = C * got[d:]
            hessian = hessian + np.triu(hessian, 1).T + penalty + 1e-6 * np.eye(d)
            step = np.linalg.solve(hessian, gradient)
            tried = [w - k * step for k in STEPS]
            values = rows.agg(*[F.sum(loss(1 - F.col("_s") * margin(features, v))) for v in [w, *tried]]).first()
            total = [v @ penalty @ v / 2 + C * (s or 0.0) for v, s in zip([w, *tried], values)]
            best = int(np.argmin(total))
            if best:
                w = tried[best - 1]
            if not best or total[0] - total[best] <= tolerance * max(abs(total[0]), 1):
                break
    return w
