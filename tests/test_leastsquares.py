"""Fits from merged block factors equal NumPy's fits on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelcast.operators.leastsquares import block_factors, merge

NAMES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 5)) * [1, 50, 0.01, 1, 1] + [0, 1000, 0, 3, 0]
    x[:, 3] = 2 * x[:, 0] - x[:, 2]  # collinear
    x[:, 4] = 7.0  # constant
    y = x[:, 0] - 0.1 * x[:, 1] + rng.normal(size=600)
    df = spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))], ["i", *NAMES, "y"])
    return x, y, df.repartition(5)


def test_equals_numpy_on_every_prefix(rows):
    x, y, df = rows
    blocks = block_factors(df, NAMES, "y", F.floor(F.col("i") / 100))
    assert sorted(blocks) == list(range(6)) and all(b.n == 100 for b in blocks.values())
    for k in range(1, 6):
        train, n = merge(blocks[b] for b in range(k)), 100 * k
        model = train.fits()[0]
        mean = x[:n].mean(0)
        want, *_ = np.linalg.lstsq(x[:n] - mean, y[:n] - y[:n].mean(), rcond=None)
        np.testing.assert_allclose(model.coefficients, want, atol=1e-8)
        error = y[n : n + 100] - (x[n : n + 100] - mean) @ want - y[:n].mean()
        scores = blocks[k].scores(model)
        assert scores["rmse"] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-8)
        assert scores["r2"] == pytest.approx(1 - (error**2).sum() / ((y[n : n + 100] - y[n : n + 100].mean()) ** 2).sum(), rel=1e-7)


def test_penalties_and_predictions(rows):
    x, y, df = rows
    factor = block_factors(df, NAMES, "y", F.lit(0))[0]
    mean = x.mean(0)
    for penalty, model in zip((0.1, 10.0, 1e5), factor.fits((0.1, 10.0, 1e5))):
        want = np.linalg.solve((x - mean).T @ (x - mean) + penalty * np.eye(5), (x - mean).T @ (y - y.mean()))
        np.testing.assert_allclose(model.coefficients, want, atol=1e-8)
    got = PipelineModel([model.transformer()]).transform(df).select("i", "prediction", model.predict().alias("p")).toPandas().sort_values("i")
    np.testing.assert_allclose(got.prediction, (x - mean) @ want + y.mean(), rtol=1e-9)
    np.testing.assert_allclose(got.prediction, got.p, rtol=1e-12)


def test_few_rows(rows):
    _, y, df = rows
    one = block_factors(df.where("i < 1"), NAMES, "y", F.lit(3))[3]
    assert one.scores(one.fits()[0]) == {"rmse": pytest.approx(0, abs=1e-9), "r2": None}
    assert block_factors(df.where("i < 0"), NAMES, "y", F.lit(0)) == {}
