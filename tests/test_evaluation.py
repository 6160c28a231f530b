"""Scores, comparisons and error tables against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from panelcast.operators import evaluation as E
from panelcast.operators import models as M


def test_fold_scores_are_averaged_per_model(spark):
    folds = spark.createDataFrame(
        [("a", 0, 0.2, 1.0, 3.0), ("a", 1, 0.6, 3.0, 5.0), ("b", 0, 0.5, 2.0, 4.0)],
        "model string, fold int, r2 double, rmse double, mae double")
    rows = {r["model"]: r for r in E.cv_summary(folds, scores=("r2", "rmse", "mae")).collect()}
    assert tuple(rows["a"])[1:] == pytest.approx((0.4, 0.2, 2.0, 1.0, 4.0, 1.0))
    assert tuple(rows["b"])[1:] == pytest.approx((0.5, 0.0, 2.0, 0.0, 4.0, 0.0))
    assert E.cv_summary(folds).columns == ["model", "cv_r2_mean", "cv_r2_std", "cv_rmse_mean", "cv_rmse_std"]


def test_comparison_ranks_by_test_fit_and_marks_the_least_error(spark):
    folds = spark.createDataFrame([("a", 0.1, 1.0), ("b", 0.2, 2.0)], "model string, r2 double, rmse double")
    scores = spark.createDataFrame(
        [("a", "train", 1.0, 0.5, 0.9), ("a", "test", 2.0, 1.5, 0.4),
         ("b", "train", 1.5, 0.7, 0.8), ("b", "test", 3.0, 2.5, 0.7)],
        "model string, split string, rmse double, mae double, r2 double")
    rows = E.model_comparison(E.cv_summary(folds), scores, {"a": "linear", "b": "tree"}).collect()
    got = [(r["model"], r["rank"], r["best_r2"], r["best_rmse"], r["family"], r["band"], r["test_mae"]) for r in rows]
    assert got == [("b", 1, True, False, "tree", "excellent", 2.5), ("a", 2, False, True, "linear", "moderate", 1.5)]


def test_errors_per_entity_and_period(spark):
    pred = spark.createDataFrame(
        [(1, "2020-W01", 1.0, 2.0), (1, "2020-W02", 3.0, 3.0), (1, "2020-W03", 5.0, 3.0), (2, "2020-W01", 4.0, 1.0),
         (2, "2020-W02", None, 1.0)],
        "artist_id bigint, week string, y_true double, y_pred double")
    first, second = E.entity_errors(pred).collect()
    assert tuple(first) == pytest.approx((1, 3, 1.0, 1 - 5 / 8))
    assert (second["artist_id"], second["n"], second["mae"], second["r2"]) == (2, 1, 3.0, None)
    assert [r["artist_id"] for r in E.entity_errors(pred, top=1).collect()] == [1]
    weeks = {r["week"]: (r["n"], r["mae"], r["rmse"]) for r in E.period_errors(pred).collect()}
    assert weeks["2020-W01"] == pytest.approx((2, 2.0, math.sqrt(5.0)))
    assert weeks["2020-W02"] == (1, 0.0, 0.0) and weeks["2020-W03"] == (1, 2.0, 2.0)


def test_importances_are_ranked_and_compared(spark):
    table = E.importance_table(spark, [("x", 0.2), ("z", 0.5), ("y", 0.5)], top_n=2).collect()
    assert [tuple(r) for r in table] == [("y", 0.5, 1), ("z", 0.5, 2)]
    assert E.importance_table(spark, None).count() == 0
    both = spark.createDataFrame(
        [("a", "x", 0.9), ("a", "y", 0.1), ("a", "z", 0.0), ("b", "y", 0.6), ("b", "x", 0.3), ("b", "z", 0.1)],
        "model string, feature string, importance double")
    # Each model's best feature is chosen; scores count only among its two best.
    rows = E.importance_comparison(both, union_top=1, lookup_top=2).collect()
    assert [r["feature"] for r in rows] == ["x", "y"]
    assert [r["mean_importance"] for r in rows] == pytest.approx([0.6, 0.35])


def test_probabilities_of_three_classes(spark):
    rows = spark.createDataFrame([(i, float(i), float(i // 4)) for i in range(12)], "id int, x double, c double")
    model = M.fit("random_forest_classifier", rows, ["x"], "c", n_estimators=10)
    got = M.predict_proba(model, rows, ["id"])
    assert got.columns == ["id", "p0", "p1", "p2"]
    assert all(r["p0"] + r["p1"] + r["p2"] == pytest.approx(1.0) for r in got.collect())
