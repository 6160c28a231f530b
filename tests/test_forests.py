"""Tree models fitted to groups of alike rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import models as M


@pytest.fixture(scope="module")
def steps(spark):
    """20,000 rows of 20 different kinds: the label depends on both features."""
    kinds = spark.range(20_000).select((F.col("id") % 5).cast("double").alias("a"), (F.col("id") % 4).cast("double").alias("b"))
    return kinds.select("*", (3 * F.col("a") + F.when(F.col("b") > 1, 10).otherwise(0)).alias("y"), (F.col("a") + F.col("b") > 3).cast("int").alias("up"))


@pytest.mark.parametrize("name", ["random_forest_regressor", "gradient_boosting_regressor"])
def test_numbers_are_learned_from_groups(spark, steps, name, monkeypatch):
    seen = []
    checkpoint = type(steps).checkpoint
    monkeypatch.setattr(type(steps), "checkpoint", lambda df, *a: seen.append(checkpoint(df, *a)) or seen[-1])
    model = M.fit(name, steps, ["a", "b"], "y", n_estimators=30, learning_rate=0.3)
    # The passes of the fit read one row per kind, however many rows there are.
    assert [df.count() for df in seen] == [20] and seen[0].agg(F.sum("_n")).first()[0] == 20_000
    got = model.transform(steps.distinct()).toPandas()
    assert np.allclose(got.prediction, got.y, atol=0.6)
    assert sum(v for _, v in M.coefficients(model, ["a", "b"])) == pytest.approx(1)


@pytest.mark.parametrize("name", ["random_forest_classifier", "gradient_boosting_classifier"])
def test_classes_are_learned_from_groups(steps, name):
    model = M.fit(name, steps, ["a", "b"], "up", n_estimators=20)
    got = model.transform(steps.distinct()).toPandas()
    assert (got.prediction == got.up).all()
    p = M.predict_proba(model, steps.distinct(), ["a", "b"]).toPandas()
    assert np.allclose(p.p0 + p.p1, 1) and p.p1.between(0, 1).all()


def test_forest_repeats_its_trees(steps):
    twice = [M.fit("random_forest_regressor", steps.repartition(n), ["a", "b"], "y", n_estimators=5, max_depth=2) for n in (1, 7)]
    a, b = (m.transform(steps.distinct()).orderBy("a", "b").toPandas().prediction for m in twice)
    assert np.allclose(a, b) and a.nunique() > 4


def jobs(spark, fit):
    """The fitted model and how many Spark jobs that took."""
    spark.sparkContext.setJobGroup("fit", "")
    model = fit()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return model, len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit"))


def test_several_classes_are_boosted_without_jobs_per_tree(spark, steps):
    rows = steps.withColumn("band", (F.col("a") + F.col("b")).cast("int") % 3)
    model, n = jobs(spark, lambda: M.fit("gradient_boosting", rows, ["a", "b"], "band", n_estimators=40, n_classes=3))
    assert n < 40
    p = M.predict_proba(model, rows.distinct(), ["a", "band"]).toPandas()
    names = ["p0", "p1", "p2"]
    assert np.allclose(p[names].sum(axis=1), 1) and (p[names].to_numpy().argmax(1) == p.band).all()


def test_few_sketches_are_merged(steps, monkeypatch):
    seen, quantiles = [], M.approx_quantiles
    monkeypatch.setattr(M, "approx_quantiles", lambda df, *a, **k: seen.append(df.rdd.getNumPartitions()) or quantiles(df, *a, **k))
    bins = M.fit_bins(steps.repartition(100), ["a"])
    assert seen == [M.SKETCHES] and bins.getSplitsArray()[0][1:-1] == [0, 1, 2, 3, 4]


def test_boosted_numbers_are_those_of_single_rows(spark, steps):
    model, n = jobs(spark, lambda: M.fit("gradient_boosting_regressor", steps, ["a", "b"], "y", n_estimators=40))
    assert n < 40
    single = M.fit("gradient_boosting_regressor", steps, ["a", "b"], "y", to_save=True, n_estimators=40)
    got, want = (m.transform(steps.distinct()).orderBy("a", "b").toPandas().prediction for m in (model, single))
    assert np.allclose(got, want, atol=1e-6)


def test_boosted_chances_are_those_of_single_rows(spark, steps):
    rows = steps.withColumn("up", F.when(F.rand(3) < 0.1, 1 - F.col("up")).otherwise(F.col("up"))).localCheckpoint()
    model, n = jobs(spark, lambda: M.fit("gradient_boosting_classifier", rows, ["a", "b"], "up", n_estimators=40))
    assert n < 40
    single = M.fit("gradient_boosting_classifier", rows, ["a", "b"], "up", to_save=True, n_estimators=40)
    kinds = rows.select("a", "b").distinct()
    got, want = (M.predict_proba(m, kinds, ["a", "b"]).orderBy("a", "b").toPandas().p1 for m in (model, single))
    assert np.allclose(got, want, atol=1e-6)
