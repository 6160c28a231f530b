"""Model registry over MLlib estimators, fitting, scoring and persistence.

Every model is a ``PipelineModel``: an optional scaler stage, a vector
assembler and the fitted estimator, so a saved model carries its scaler.
Fitting is distributed by MLlib (normal equations or tree aggregation); only
model parameters reach the driver.

Trees see features only as bins. Those of few features are therefore fitted to groups of
rows that share all bins, weighted with their number of rows: the splits are those of the
single rows, but the trees grow on a table that stops growing with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.quantiles import approx_quantiles
from panelcast.operators.boosting import fit_boosted
from panelcast.operators.forests import fit_forest
from panelcast.session import shared_dir

REGRESSORS = (
    "linear_regression", "ridge_regression", "random_forest_regressor", "gradient_boosting_regressor",
)
CLASSIFIERS = (
    "logistic_regression", "random_forest_classifier", "gradient_boosting_classifier", "svm_classifier",
)
ALIASES = {
    "random_forest": "random_forest_classifier",
    "gradient_boosting": "gradient_boosting_classifier",
    "svm": "svm_classifier",
}
LINEAR = ("linear_regression", "ridge_regression", "logistic_regression", "svm_classifier")
BOOSTED = ("gradient_boosting_regressor", "gradient_boosting_classifier")
FORESTS = ("random_forest_regressor", "random_forest_classifier")
GROUPED_FEATURES = 4  # with more, hardly two rows share all their bins
# Quantiles between bins: 31 evenly spaced ones, and finer ones at both ends, where few rows lie far apart.
TAILS = tuple(1 / (32 * 4**k) for k in range(1, 5))
EDGES = tuple(sorted([i / 32 for i in range(1, 32)] + [q for t in TAILS for q in (t, 1 - t)]))
SKETCHES = 32


def canonical(name: str) -> str:
    name = ALIASES.get(name, name)
    if name not in REGRESSORS + CLASSIFIERS:
        raise ValueError(f"unknown model type {name!r}")
    return name


def family(name: str) -> str:
    return "linear" if canonical(name) in LINEAR else "tree"


def is_classifier(name: str) -> bool:
    return canonical(name) in CLASSIFIERS


def make_estimator(
    name: str, train: DataFrame, label: str, *, features: str = "features", seed: int = 42,
    n_estimators: int = 100, alpha: float = 10.0, C: float = 1.0, max_depth: int | None = None,
    learning_rate: float = 0.1, max_bins: int = 32, svm_reg: float = 1e-4, n_classes: int = 2,
):
    """The MLlib estimator for ``name``; penalties are mapped to MLlib's scaling.

    Ridge minimises sum (y - b0 - b.x)^2 + alpha |b|^2: MLlib's normal solver
    scales the loss by 1 / 2n and divides the penalty by the label's std, so
    regParam = alpha * std_pop(y) / n. Logistic regression minimises log-loss
    sum + |b|^2 / (2C): regParam = 1 / (C n). Penalties apply to the features
    as given (no internal standardisation); intercepts are not penalised.
    """
    name = canonical(name)
    common = dict(featuresCol=features, labelCol=label)
    if name == "linear_regression":
        return LinearRegression(regParam=0.0, solver="normal", **common)
    if name == "ridge_regression":
        row = train.agg(F.count(label).alias("n"), F.stddev_pop(label).alias("s")).first()
        reg = alpha * (row["s"] or 0.0) / max(row["n"], 1)
        return LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False,
                                solver="normal", **common)
    if name == "random_forest_regressor":
        return RandomForestRegressor(numTrees=n_estimators, featureSubsetStrategy="all",
                                     maxDepth=max_depth or 10, maxBins=max_bins, seed=seed, **common)
    if name == "gradient_boosting_regressor":
        return GBTRegressor(maxIter=n_estimators, maxDepth=max_depth or 3, stepSize=learning_rate,
                            maxBins=max_bins, seed=seed, lossType="squared", **common)
    if name == "logistic_regression":
        n = train.count()
        return LogisticRegression(regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                                  standardization=False, maxIter=200, tol=1e-10, **common)
    if name == "random_forest_classifier":
        return RandomForestClassifier(numTrees=n_estimators, featureSubsetStrategy="sqrt",
                                      impurity="gini", maxDepth=max_depth or 10, maxBins=max_bins,
                                      seed=seed, **common)
    if name == "gradient_boosting_classifier":
        gbt = GBTClassifier(maxIter=n_estimators, maxDepth=max_depth or 3, stepSize=learning_rate,
                            maxBins=max_bins, seed=seed, lossType="logistic", **common)
        return gbt if n_classes <= 2 else OneVsRest(classifier=gbt, parallelism=n_classes, **common)
    svc = LinearSVC(regParam=svm_reg, maxIter=1000, **common)
    return svc if n_classes <= 2 else OneVsRest(classifier=svc, **common)


def fit_bins(train: DataFrame, columns: Sequence[str]) -> Bucketizer:
    """A pipeline stage that adds ``{column}_bin``: the place of each value among the quantiles.
    One task merges the fine sketches of all others, so a large table is read by few of them."""
    found = approx_quantiles(train.select(*columns).coalesce(SKETCHES), list(columns), list(EDGES), accuracy=100_000)
    inner = [sorted({v for v in found[c] if v is not None}) or [0.0] for c in columns]
    return Bucketizer(
        splitsArray=[[float("-inf"), *edges, float("inf")] for edges in inner],
        inputCols=list(columns), outputCols=[f"{c}_bin" for c in columns],
    )


def fit_alike(
    name: str, train: DataFrame, feature_cols: Sequence[str], label: str, *, n_estimators: int = 100,
    max_depth: int | None = None, seed: int = 42, n_classes: int = 2, learning_rate: float = 0.1,
) -> list[Transformer]:
    """The stages of a tree model of few features, fitted to groups of rows that share all bins.

    Classes are kept apart. So are the labels of a forest of numbers, by bins of their own, since
    each tree draws its own rows; a group then has their mean label.
    """
    shared_dir(train.sparkSession)
    bins = fit_bins(train, feature_cols)
    columns, rows = bins.getOutputCols(), bins.transform(train)
    apart = F.lit(0)
    if is_classifier(name):
        apart = F.col(label)
    elif name in FORESTS:
        rows = fit_bins(train, [label]).transform(rows)
        apart = F.col(f"{label}_bin")
    # Without their metadata, bins are numbers in order and not names of categories.
    rows = rows.select(*[F.col(c).alias(c, metadata={}) for c in columns], label, apart.alias("_apart"))
    alike = rows.groupBy(*columns, "_apart").agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("_n")).checkpoint()
    classes = max(n_classes, int(alike.agg(F.max(label)).first()[0]) + 1) if is_classifier(name) else 0
    if name in FORESTS:
        return [bins, fit_forest(alike, columns, label, "_n", classes, n_estimators, max_depth or 10, seed)]
    return [bins, fit_boosted(alike, columns, label, "_n", classes, n_estimators, max_depth or 3, learning_rate)]


def fit(
    name: str, train: DataFrame, feature_cols: Sequence[str], label: str,
    scaler: Transformer | None = None, to_save: bool = False, **params,
) -> PipelineModel:
    """Fit ``name`` on ``train``; the returned model scales, assembles and predicts.
    A forest that is to be saved must be MLlib's, fitted to single rows."""
    name = canonical(name)
    train = train.withColumn(label, F.col(label).cast("double"))
    before = [scaler] if scaler is not None else []
    if name in BOOSTED + FORESTS and len(feature_cols) <= GROUPED_FEATURES and not to_save:
        scaled = scaler.transform(train) if scaler is not None else train
        return PipelineModel(before + fit_alike(name, scaled, feature_cols, label, **params))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    est = make_estimator(name, train, label, **params)
    return Pipeline(stages=[*before, assembler, est]).fit(train)


def require_trained(model) -> None:
    if not isinstance(model, Transformer):
        raise ValueError("model is not trained; fit it before scoring")


def predict(model, df: DataFrame, keys: Sequence[str], label: str, out: str = "y_pred") -> DataFrame:
    """Keys, ``y_true`` and the model's prediction per row."""
    require_trained(model)
    scored = model.transform(df)
    return scored.select(*keys, F.col(label).cast("double").alias("y_true"),
                         F.col("prediction").alias(out))


def predict_proba(model, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys and one probability per class, ``p0``, ``p1`` and so on; error for models without them.

    Where each class has a model of its own against the rest, their probabilities are
    scaled to sum to 1; if all are 0, the classes are equally likely.
    """
    require_trained(model)
    *before, last = model.stages if isinstance(model, PipelineModel) else [model]
    parts = last.models if isinstance(last, OneVsRestModel) else [last]
    if not all(m.hasParam("probabilityCol") for m in parts):
        raise ValueError(f"{type(parts[0]).__name__} gives no class probabilities")
    if len(parts) == 1:
        p = vector_to_array(F.col("probability"))
        return model.transform(df).select(*keys, *[p[i].alias(f"p{i}") for i in range(last.numClasses)])
    for stage in before:
        df = stage.transform(df)
    for i, m in enumerate(parts):
        df = m.transform(df).select(*keys, "features", *[f"p{j}" for j in range(i)], vector_to_array("probability")[1].alias(f"p{i}"))
    names = [f"p{i}" for i in range(len(parts))]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return df.select(*keys, *[F.coalesce(F.try_divide(F.col(n), total), F.lit(1 / len(parts))).alias(n) for n in names])


def estimator_of(model: PipelineModel):
    return model.stages[-1]


def coefficients(model: PipelineModel, feature_names: Sequence[str]) -> list[tuple[str, float]] | None:
    """(feature, importance) from tree importances or absolute coefficients; None if neither."""
    est = estimator_of(model)
    if hasattr(est, "featureImportances"):
        vals = est.featureImportances.toArray()
    elif hasattr(est, "coefficients"):
        vals = [abs(v) for v in est.coefficients.toArray()]
    else:
        return None
    return [(f, float(v)) for f, v in zip(feature_names, vals)]


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
