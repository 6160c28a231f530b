"""The lag-model chain: DuckDB statements where SQL states the result, closed
forms for the linear models, and planted-signal checks for the others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.positions import with_row_position
from panelcast.operators import evaluation as E
from panelcast.operators import models as M
from panelcast.operators import outliers as O
from panelcast.operators import validation as V
from panelcast.plans import lagmodel as LM
from panelcast.plans import lagmodel_sql as Q
from panelcast.plans.bands import growth_band_models
from tests.oracle import assert_matches

CASES = [
    (LM.complete_cases, Q.COMPLETE_CASES_SQL),
    (LM.outliers_remove, Q.WITHIN_THREE_SD_SQL),
    (LM.outliers_winsorize, Q.WINSORIZED_SQL),
    (LM.outliers_log_transform, Q.LOG_LABEL_SQL),
    (LM.temporal_split, Q.TIME_SPLIT_SQL),
    (LM.standard_scale, Q.TRAIN_SCALED_SQL),
    (LM.time_series_folds, Q.EXPANDING_FOLDS_SQL),
    (LM.feature_correlations, Q.TRAIN_CORRELATIONS_SQL),
    (LM.feature_trends, Q.TRAIN_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.fixture(scope="module")
def modelling(spark, sf001):
    ms = LM.modelling_set(spark, sf001)
    pdf = ms.rows.toPandas()
    return ms, pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def design(df):
    return np.column_stack([np.ones(len(df)), df[LM.SCALED].to_numpy(float)])


def test_least_squares_equals_closed_form(spark, sf001, modelling):
    _, train, test = modelling
    beta, *_ = np.linalg.lstsq(design(train), train.target_log.to_numpy(), rcond=None)
    got = LM.linear_regression(spark, sf001).toPandas().sort_values(["artist_id", "week", "y_true"])
    want = test.assign(p=design(test) @ beta).sort_values(["artist_id", "week", "target_log"])
    np.testing.assert_allclose(np.sort(got.y_pred.to_numpy()), np.sort(want.p.to_numpy()), rtol=1e-6, atol=1e-6)


def test_ridge_equals_closed_form(spark, sf001, modelling):
    _, train, test = modelling
    X, y = train[LM.SCALED].to_numpy(float), train.target_log.to_numpy()
    xm, ym = X.mean(0), y.mean()
    b = np.linalg.solve((X - xm).T @ (X - xm) + 10.0 * np.eye(X.shape[1]), (X - xm).T @ (y - ym))
    b0 = ym - xm @ b
    want = np.sort(test[LM.SCALED].to_numpy(float) @ b + b0)
    got = np.sort(LM.ridge_regression(spark, sf001).toPandas().y_pred.to_numpy())
    np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-6)


def test_logistic_matches_newton_solution(spark, sf001, modelling):
    _, train, test = modelling
    X, y = design(train), train.up.to_numpy(float)
    w = np.zeros(X.shape[1])
    pen = np.diag([0.0] + [1.0] * (X.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) + pen @ w
        h = X.T @ (X * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(h, g)
    want = np.sort(1 / (1 + np.exp(-design(test) @ w)))
    got = np.sort(LM.logistic_regression(spark, sf001).toPandas().probability.to_numpy())
    np.testing.assert_allclose(got, want, atol=1e-4)


def test_cross_validation_refits_each_fold(spark, sf001, modelling):
    _, train, _ = modelling
    train = train.sort_values("row_pos")
    n = len(train)
    got = LM.cross_validate(spark, sf001).toPandas().set_index("fold")
    for i, (a, b) in enumerate(V.fold_bounds(n, 5)):
        fit, val = train.iloc[:a], train.iloc[a:b]
        beta, *_ = np.linalg.lstsq(design(fit), fit.target_log.to_numpy(), rcond=None)
        err = val.target_log.to_numpy() - design(val) @ beta
        sst = ((val.target_log - val.target_log.mean()) ** 2).sum()
        assert got.loc[i, "n"] == len(val)
        assert got.loc[i, "rmse"] == pytest.approx(np.sqrt((err ** 2).mean()), rel=1e-6)
        assert got.loc[i, "r2"] == pytest.approx(1 - (err ** 2).sum() / sst, rel=1e-6, abs=1e-9)


def test_folds_train_only_on_earlier_rows(spark, sf001):
    folds = LM.time_series_folds(spark, sf001).toPandas()
    for _, g in folds.groupby("fold"):
        assert g[g.role == "train"].row_pos.max() < g[g.role == "validate"].row_pos.min()


def test_fold_bounds_example():
    assert V.fold_bounds(10, 3) == [(4, 6), (6, 8), (8, 10)]


def test_regression_metrics_by_hand(spark, sf001):
    pred = LM.predict_growth(spark, sf001)
    pdf = pred.toPandas()
    got = LM.regression_metrics(spark, sf001).toPandas().set_index("split")
    for split, g in list(pdf.groupby("split")) + [("all", pdf)]:
        err = g.y_true - g.y_pred
        assert got.loc[split, "n"] == len(g)
        assert got.loc[split, "mae"] == pytest.approx(err.abs().mean(), rel=1e-9)
        assert got.loc[split, "r2"] == pytest.approx(1 - (err ** 2).sum() / ((g.y_true - g.y_true.mean()) ** 2).sum(), rel=1e-9)


def test_classification_metrics_by_hand(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (1, 1), (0, 1)], "up int, prediction int")
    r = E.classification_metrics(df).first()
    # class 0: tp 2, support 3, predicted 3; class 1: tp 2, support 3, predicted 3
    assert r["n"] == 6 and r["accuracy"] == pytest.approx(4 / 6)
    assert r["precision"] == pytest.approx(2 / 3) and r["recall"] == pytest.approx(2 / 3)


def test_residual_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(float(i), 0.0) for i in range(11)], "y_true double, y_pred double")
    h = E.residual_histogram(df, bins=5).toPandas()
    assert list(h["bin"]) == [1, 2, 3, 4, 5] and h["count"].sum() == 11 and h["count"].iloc[-1] == 3
    same = spark.createDataFrame([(1.0, 0.0)] * 3, "y_true double, y_pred double")
    h = E.residual_histogram(same, bins=50).toPandas()
    assert len(h) == 50 and h["count"].sum() == 3


def test_constant_feature_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "x double, y double")
    r = E.feature_correlations(df, ["x"], "y").first()
    assert r["correlation"] is None and r["contribution_type"] == "Negative"


def test_outlier_edges(spark):
    five = spark.createDataFrame([(5,), (5,), (5,)], "y bigint")
    assert O.remove_outliers(five, "y").count() == 0
    w = O.winsorize(spark.createDataFrame([(1,), (2,), (10,)], "y bigint"), "y", "w")
    assert sorted(r["w"] for r in w.collect()) == pytest.approx([1.02, 2.0, 9.84])
    lg = O.log_transform(spark.createDataFrame([(-1,), (0,)], "y bigint"), "y", "l")
    assert sorted(r["l"] for r in lg.collect()) == pytest.approx([np.log(2), np.log(3)])


def test_split_counts(spark):
    df = spark.range(585).select(F.col("id").alias("k"))
    s = V.temporal_split(df, ["k"]).groupBy("split").count().toPandas().set_index("split")["count"]
    assert s["train"] == 468 and s["test"] == 117


def test_tree_models_beat_the_mean(spark, sf001, modelling):
    _, train, test = modelling
    y = test.target_log.to_numpy()
    base = ((y - train.target_log.mean()) ** 2).sum()
    rf = LM.random_forest_regressor(spark, sf001).toPandas()
    assert rf.y_pred.between(train.target_log.min(), train.target_log.max()).all()
    assert ((rf.y_true - rf.y_pred) ** 2).sum() <= base
    gb = LM.gradient_boosting_regressor(spark, sf001).toPandas()
    assert np.isfinite(gb.y_pred).all() and ((gb.y_true - gb.y_pred) ** 2).sum() <= base


@pytest.mark.parametrize("job", [LM.logistic_regression, LM.random_forest_classifier,
                                 LM.gradient_boosting_classifier])
def test_classifiers_beat_the_majority_class(spark, sf001, modelling, job):
    _, train, _ = modelling
    majority = max(train.up.mean(), 1 - train.up.mean())
    out = job(spark, sf001).toPandas()
    assert set(out.prediction.unique()) <= {0, 1}
    assert (out.prediction == out.up).mean() >= majority


def test_margin_classifier_reaches_the_minimum(spark):
    from panelcast.operators.margin import fit_margin

    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2)) * [1, 5]
    up = (x @ [1.5, -0.3] + 0.4 + rng.normal(size=400) > 0).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(u)) for r, u in zip(x, up)], "a double, b double, up int")
    w, s = fit_margin(df, ["a", "b"], "up"), np.where(up == 1, 1.0, -1.0)

    def loss(v):
        return (v[:2] @ v[:2]) / 2 + np.maximum(0, 1 - s * (x @ v[:2] + v[2])).sum()

    # The loss is convex: no small move in any direction may lower it noticeably.
    for size in (1e-3, 1e-2, 0.1, 1.0):
        for step in rng.normal(size=(300, 3)):
            assert loss(w + size * step) >= loss(w) * (1 - 1e-4)


def test_entity_series_gives_the_entity_errors(spark, sf001):
    series, errors = LM.entity_prediction_series(spark, sf001).toPandas(), LM.entity_errors(spark, sf001).toPandas()
    assert set(series.artist_id) == set(errors.artist_id)
    for r in errors.itertuples():
        g = series[series.artist_id == r.artist_id].sort_values("position")
        assert g.position.tolist() == list(range(1, r.n + 1)) and g.week.is_monotonic_increasing
        error = g.y_true - g.y_pred
        assert np.isclose(error.abs().mean(), r.mae)
        assert np.isclose(1 - (error**2).sum() / ((g.y_true - g.y_true.mean()) ** 2).sum(), r.r2)


def test_probabilities_and_errors(spark, sf001, modelling):
    p = LM.predict_proba(spark, sf001).toPandas()
    assert np.allclose(p.p0 + p.p1, 1.0) and p.p1.between(0, 1).all()
    ms, svc = LM.fitted(spark, sf001, "svm_classifier")
    with pytest.raises(ValueError):
        M.predict_proba(svc, ms.test, LM.KEYS)
    untrained = M.make_estimator("linear_regression", ms.train, "target_log")
    with pytest.raises(ValueError):
        M.predict(untrained, ms.test, LM.KEYS, "target_log")
    with pytest.raises(ValueError):
        M.canonical("xgboost")


@pytest.fixture(scope="module")
def plays(spark, tmp_path_factory):
    """A folder with the weekly plays of 20 artists over 40 weeks."""
    folder = str(tmp_path_factory.mktemp("plays"))
    spark.range(800).selectExpr(
        "id % 20 AS artist_id", "'a' AS artist_name", "1L AS platform_id", "'Spotify' AS platform_name",
        "date_add(DATE'2021-01-04', 7 * int(id div 20)) AS week_start_date",
        "date_add(DATE'2021-01-10', 7 * int(id div 20)) AS week_end_date", "1000 + id * id % 701 AS number_of_streams",
    ).write.parquet(f"{folder}/artist_mstreams_week.parquet")
    return folder


def test_the_label_minimum_reads_stored_rows(spark, plays, monkeypatch):
    seen, log = [], O.log_transform
    monkeypatch.setattr(O, "log_transform", lambda df, *a: seen.append(df) or log(df, *a))
    LM.split_rows(spark, plays)
    assert len(seen) == 1 and "Window" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [LM.gradient_boosting_classifier, LM.gradient_boosting_regressor, growth_band_models])
def test_trees_score_the_latest_rows_in_all_tasks(spark, plays, job):
    plan = job(spark, plays)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [artist_id" in plan


def test_positions_of_rows_stored_by_column(spark):
    df = spark.range(5000).selectExpr("id % 97 AS k", "id").repartition(9)
    got = sorted((r.row_pos, r.k, r.id) for r in with_row_position(df, ["k", "id"], in_order=False).collect())
    assert [p for p, _, _ in got] == list(range(5000)) and [r[1:] for r in got] == sorted(r[1:] for r in got)
    assert with_row_position(df.limit(0), ["k"], in_order=False).count() == 0
