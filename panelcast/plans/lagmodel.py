"""The plays-lag modelling set and the model, validation and diagnostic jobs on it.

Modelling set: Spotify plays series; features lag1, lag2, lag4 (plays of the
1st, 2nd, 4th earlier row of the artist); label target = plays; rows missing
any of them dropped. The label is log-transformed (shifted when not positive),
rows are split 80/20 in (week, artist, target, lags) order, and the lags are
standardised with train-only mean and population std.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluation as E
from panelcast.operators import models as M
from panelcast.operators import outliers as O
from panelcast.operators import validation as V
from panelcast.operators import windows as W
from panelcast.operators.filters import complete_cases as keep_complete
from panelcast.operators.impute import materialize
from panelcast.operators.margin import fit_margin, margin
from panelcast.plans.loading import load_stream_weeks
from panelcast.spec import SERIES

KEYS = ["artist_id", "week"]
LAGS = ["lag1", "lag2", "lag4"]
SCALED = [f"{c}_s" for c in LAGS]
SPLIT_ORDER = ["week", "artist_id", "target", "lag1", "lag2", "lag4"]
REGRESSION_MODELS = M.REGRESSORS


def lagged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stream_weeks(spark, data_dir).select("artist_id", "week", "week_start_date", "number_of_streams")
    s = W.add_lags(s, SERIES, ["number_of_streams"], (1, 2, 4), name="lag{k}")
    return s.withColumn("target", F.col("number_of_streams"))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, the three plays lags and the plays label, complete rows only."""
    return keep_complete(lagged_series(spark, data_dir), KEYS, LAGS, "target")


def outliers_remove(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Complete rows whose label is within ``threshold`` sample stds of the mean."""
    return O.remove_outliers(complete_cases(spark, data_dir), "target", threshold)


def outliers_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label clipped to its exact 1st and 99th percentiles."""
    w = O.winsorize(complete_cases(spark, data_dir), "target", "target_w")
    return w.select("artist_id", "week", "target", "target_w")


def outliers_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + label), shifted by |min| + 1 when the minimum is not positive."""
    t = O.log_transform(complete_cases(spark, data_dir), "target", "target_log")
    return t.select("artist_id", "week", "target", "target_log")


def split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    # Stored by the split, so that the label's minimum needs no second pass over the feed.
    split = V.temporal_split(complete_cases(spark, data_dir), SPLIT_ORDER, test_size, in_order=False)
    return O.log_transform(split, "target", "target_log")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete row with its position in week order and 'train' / 'test'."""
    return split_rows(spark, data_dir).select("artist_id", "week", "target", "row_pos", "split")


@dataclass
class ModellingSet:
    rows: DataFrame  # keys, lags, scaled lags, target, target_log, up, row_pos, split
    scaler: SQLTransformer

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def stored(self) -> ModellingSet:
        """The same set with what models need written once, for jobs that read it many times."""
        return ModellingSet(materialize(self.rows.select(*KEYS, "split", "row_pos", *SCALED, "target_log")), self.scaler)


def modelling_set(spark: SparkSession, data_dir: str) -> ModellingSet:
    split = split_rows(spark, data_dir)
    scaler = V.fit_standard_scaler(split.where(F.col("split") == "train"), LAGS)
    rows = scaler.transform(split).withColumn(
        "up", F.when(F.col("target") > F.col("lag1"), 1).otherwise(0).cast("int")
    )
    return ModellingSet(rows, scaler)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags standardised with train-only mean and population std, for every row."""
    return modelling_set(spark, data_dir).rows.select("artist_id", "week", "split", *SCALED)


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training rows assigned to k expanding, time-ordered validation folds."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return V.time_series_folds(train, k).select("fold", "row_pos", "role")


def fold_predictions(ms: ModellingSet, name: str, k: int = 5, **params) -> DataFrame:
    """Validation predictions of a fresh model per expanding fold."""
    return V.fold_predictions(
        ms.train, lambda rows: M.fit(name, rows, SCALED, "target_log", **params),
        lambda model, rows: M.predict(model, rows, KEYS, "target_log"), k,
    )


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per expanding fold: validation rows, R-squared, RMSE and MAE of least squares."""
    preds = fold_predictions(modelling_set(spark, data_dir), "linear_regression", k)
    return E.regression_metrics(preds, ["fold"]).select("fold", "n", "r2", "rmse", "mae").orderBy("fold")


def fitted(spark: SparkSession, data_dir: str, name: str, **params):
    ms = modelling_set(spark, data_dir)
    label = "up" if M.is_classifier(name) else "target_log"
    return ms, M.fit(name, ms.train, SCALED, label, **params)


def scored_rows(ms: ModellingSet, name: str) -> DataFrame:
    """The test rows. Being the latest, they lie together in few parts; trees, which take
    longer to score them, get them dealt out to all tasks."""
    return ms.test.repartition(*KEYS) if M.family(name) == "tree" else ms.test


def _regressor_test_predictions(spark, data_dir, name, **params) -> DataFrame:
    ms, model = fitted(spark, data_dir, name, **params)
    return M.predict(model, scored_rows(ms, name), KEYS, "target_log")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares test predictions of the log label from the scaled lags."""
    return _regressor_test_predictions(spark, data_dir, "linear_regression")


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 10) test predictions."""
    return _regressor_test_predictions(spark, data_dir, "ridge_regression", alpha=10.0)


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of 100 bagged regression trees, every feature per split."""
    return _regressor_test_predictions(spark, data_dir, "random_forest_regressor", n_estimators=100)


def gradient_boosting_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of 100 boosted depth-3 trees at rate 0.1."""
    return _regressor_test_predictions(spark, data_dir, "gradient_boosting_regressor", n_estimators=100)


def _classifier_test_predictions(spark, data_dir, name, **params) -> DataFrame:
    ms, model = fitted(spark, data_dir, name, **params)
    scored = model.transform(scored_rows(ms, name))
    cols = [*KEYS, "up", F.col("prediction").cast("int").alias("prediction")]
    if "probability" in scored.columns:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return scored.select(*cols)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether plays rose, by L2 logistic regression (C = 1): test predictions."""
    return _classifier_test_predictions(spark, data_dir, "logistic_regression", C=1.0)


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier_test_predictions(spark, data_dir, "random_forest_classifier", n_estimators=100)


def gradient_boosting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier_test_predictions(
        spark, data_dir, "gradient_boosting_classifier", n_estimators=100).drop("probability")


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether plays rose, by the linear maximum-margin classifier with C = 1."""
    ms = modelling_set(spark, data_dir)
    side = margin(SCALED, fit_margin(ms.train, SCALED, "up", C=1.0))
    return ms.test.select(*KEYS, "up", (side > 0).cast("int").alias("prediction"))


def predict_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions for every modelling row, train and test."""
    ms, model = fitted(spark, data_dir, "linear_regression")
    scored = model.transform(ms.rows)
    return scored.select(*KEYS, "split", F.col("target_log").alias("y_true"), F.col("prediction").alias("y_pred"))


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the logistic model for every test row."""
    ms, model = fitted(spark, data_dir, "logistic_regression", C=1.0)
    return M.predict_proba(model, ms.test, KEYS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, RMSE, MAE, R-squared of least squares per split and overall ('all')."""
    pred = predict_growth(spark, data_dir)
    return E.regression_metrics(pred, ["split"], overall="all").select("split", "n", "rmse", "mae", "r2")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the logistic model on test rows."""
    return E.classification_metrics(logistic_regression(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of per-fold R-squared and RMSE of least squares."""
    folds = cross_validate(spark, data_dir).withColumn("model", F.lit("linear_regression"))
    return E.cv_summary(folds)


def compare_models(ms: ModellingSet, names=REGRESSION_MODELS, k: int = 5, params=None) -> DataFrame:
    """CV, train and test scores of each model, ranked by test R-squared."""
    params = params or {}
    cv_parts, split_parts = [], []
    for name in names:
        p = params.get(name, {})
        folds = fold_predictions(ms, name, k, **p)
        cv_parts.append(E.regression_metrics(folds, ["fold"]).withColumn("model", F.lit(name)))
        model = M.fit(name, ms.train, SCALED, "target_log", **p)
        scored = model.transform(ms.rows).select(
            "split", F.col("target_log").alias("y_true"), F.col("prediction").alias("y_pred"))
        split_parts.append(E.regression_metrics(scored, ["split"]).withColumn("model", F.lit(name)))
    cv = _stack(cv_parts)
    splits = _stack(split_parts)
    return E.model_comparison(E.cv_summary(cv), splits, {n: M.family(n) for n in names})


def _stack(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MODEL_PARAMS = {
    "ridge_regression": {"alpha": 10.0},
    "random_forest_regressor": {"n_estimators": 100},
    "gradient_boosting_regressor": {"n_estimators": 100},
}


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four regressors compared on CV, train and test scores."""
    return compare_models(modelling_set(spark, data_dir).stored(), REGRESSION_MODELS, 5, MODEL_PARAMS)


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Features of the least-squares model by absolute coefficient."""
    _, model = fitted(spark, data_dir, "linear_regression")
    return E.importance_table(spark, M.coefficients(model, SCALED), top_n)


def importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rankings of the four regressors side by side, 15 highest mean scores."""
    ms = modelling_set(spark, data_dir).stored()
    rows = []
    for name in REGRESSION_MODELS:
        model = M.fit(name, ms.train, SCALED, "target_log", **MODEL_PARAMS.get(name, {}))
        rows += [(name, f, v) for f, v in (M.coefficients(model, SCALED) or [])]
    imp = spark.createDataFrame(rows, "model string, feature string, importance double")
    return E.importance_comparison(imp)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each scaled lag with the log label on train rows."""
    return E.feature_correlations(modelling_set(spark, data_dir).train, SCALED, "target_log")


def feature_trends(spark: SparkSession, data_dir: str, top: int = 6) -> DataFrame:
    """Line of the log label on each of the most correlated scaled lags (train rows)."""
    ms = modelling_set(spark, data_dir)
    ranked = [r["feature"] for r in E.feature_correlations(ms.train, SCALED, "target_log").collect()]
    return E.feature_trends(ms.train, ranked[:top], "target_log")


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Least-squares test residuals in 50 equal-width bins."""
    return E.residual_histogram(linear_regression(spark, data_dir), bins)


def entity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MAE and R-squared for the 8 artists with most test rows."""
    return E.entity_errors(linear_regression(spark, data_dir))


def entity_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted log label in week order, for the artists of ``entity_errors``."""
    pred = linear_regression(spark, data_dir)
    return E.entity_series(pred, E.entity_errors(pred))


def period_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and row count of least-squares test predictions per week."""
    return E.period_errors(linear_regression(spark, data_dir))
