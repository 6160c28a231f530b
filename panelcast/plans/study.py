"""The growth study: panel, features, complete cases, outlier treatment, time
split, scaling, expanding-fold validation, fitting, scoring and reports.

``run_study`` returns every result as a DataFrame (plus the fitted models).
The modelling set is checkpointed once (the time split fixes row positions),
so every fit and report reads a materialised table instead of re-running the
panel joins and window features.
"""

from __future__ import annotations

from concurrent.futures import Executor, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import aggregates as agg
from panelcast.operators import evaluation as E
from panelcast.operators import models as M
from panelcast.operators import outliers as O
from panelcast.operators import validation as V
from panelcast.operators.filters import complete_cases
from panelcast.operators.impute import materialize, smart_impute
from panelcast.operators.leastsquares import Factor, LinearModel, block_factors, block_predictions, merge
from panelcast.plans import panel as P
from panelcast.plans.features import FeatureConfig, engineer_features
from panelcast.session import run_dir
from panelcast.sources import results as R

KEYS = ["artist_id", "week"]
ALL_MODELS = ("linear_regression", "ridge_regression", "random_forest_regressor",
              "gradient_boosting_regressor")


@dataclass(frozen=True)
class StudyConfig:
    n_artists: int = 100
    min_weeks: int = 20
    features: FeatureConfig = field(default_factory=FeatureConfig)
    impute: bool = True
    outlier_method: str = "log_transform"
    outlier_threshold: float = 3.0
    test_size: float = 0.2
    cv_folds: int = 5
    models: tuple[str, ...] = ("linear_regression",)
    seed: int = 42
    n_estimators: int = 100
    ridge_alpha: float = 10.0
    # Forests of deeper trees took longer and forecast no better.
    forest_depth: int = 5
    boosting_depth: int = 3
    # Fits submitted at a time from driver threads, folds and final models alike;
    # each fit is itself distributed.
    parallelism: int = 8

    def model_params(self, name: str) -> dict:
        p: dict = {"seed": self.seed}
        if name == "ridge_regression":
            p["alpha"] = self.ridge_alpha
        if name in ("random_forest_regressor", "gradient_boosting_regressor"):
            p["n_estimators"] = self.n_estimators
            p["max_depth"] = self.forest_depth if name == "random_forest_regressor" else self.boosting_depth
        return p


@dataclass
class StudyResult:
    config: StudyConfig
    cohort: DataFrame
    feature_names: list[str]
    modelling: DataFrame  # keys, features, label, y, row_pos, split (checkpointed)
    predictions: DataFrame  # model, artist_id, week, split, y_true, y_pred
    fold_metrics: DataFrame  # model, fold, n, rmse, mae, r2
    comparison: DataFrame
    importances: DataFrame  # model, feature, importance, rank
    models: dict[str, PipelineModel]
    summary: dict


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def study_panel(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> P.Panel:
    """The stored panel (repaired if configured) and its cohort; studies can share it."""
    p = P.weekly_panel(spark, data_dir, cfg.n_artists, cfg.min_weeks)
    panel = materialize(p.panel)
    if cfg.impute:
        panel, _, _ = smart_impute(panel, P.PANEL_ORDER, P.DEMOGRAPHIC, P.ACTIVITY, P.SOCIAL, count=False)
        panel = materialize(panel)
    return P.Panel(panel, p.cohort)


def prepare(p: P.Panel, cfg: StudyConfig):
    """Feature names and the split modelling set."""
    panel = p.panel
    wide, names = engineer_features(panel, P.ROW_ORDER, cfg.features)
    label = cfg.features.label
    # Stored before incomplete rows go: a filter on every feature above the layered
    # windows makes Spark infer constraints for minutes while it plans.
    rows = complete_cases(materialize(wide.select(*KEYS, *names, label)), KEYS, names, label)
    rows = O.treat_outliers(rows, label, "y", cfg.outlier_method, cfg.outlier_threshold)
    split = V.temporal_split(rows, ["week", "artist_id", label, F.xxhash64(*names)], cfg.test_size)
    return names, split


def fold_block(n_train: int, folds: int) -> Column:
    """0 for the rows before the first fold, then the fold's number from 1; test rows last."""
    starts = [a for a, _ in V.fold_bounds(n_train, folds)] + [n_train]
    return sum(((F.col("row_pos") >= s).cast("int") for s in starts), F.lit(0))


def linear_blocks(rows: DataFrame, features: list[str], n_train: int, folds: int) -> list[Factor]:
    """What linear fits need of the rows of each ``fold_block``, from one pass over them."""
    held = block_factors(rows, features, "y", fold_block(n_train, folds))
    empty = Factor(tuple(features), 0, np.zeros((len(features) + 2,) * 2))
    return [held.get(b, empty) for b in range(folds + 2)]


def _fit_linear(
    rows: DataFrame, features: list[str], n_train: int, folds: int, penalties: dict[str, float],
) -> tuple[dict[str, LinearModel], DataFrame]:
    """Each model fitted to all training rows, and the errors of the folds' own models."""
    blocks = linear_blocks(rows, features, n_train, folds)
    fits = [merge(blocks[: k + 1]).fits(list(penalties.values())) for k in range(folds + 1)]
    by_fold = {name: {k + 1: fits[k][i] for k in range(folds)} for i, name in enumerate(penalties)}
    scored = block_predictions(rows, "y", fold_block(n_train, folds), by_fold)
    metrics = E.regression_metrics(scored.withColumn("fold", F.col("block") - 1), ["fold", "model"])
    return {name: fits[folds][i] for i, name in enumerate(penalties)}, metrics


def _fit_folds(train: DataFrame, name: str, feats, cfg: StudyConfig, pool: Executor) -> DataFrame:
    preds = V.fold_predictions(
        train, lambda rows: M.fit(name, rows, feats, "y", **cfg.model_params(name)),
        lambda model, rows: M.predict(model, rows, KEYS, "y"), cfg.cv_folds, pool=pool,
    )
    return E.regression_metrics(preds, ["fold"]).withColumn("model", F.lit(name))


def run_study(
    spark: SparkSession, data_dir: str, cfg: StudyConfig = StudyConfig(), base: P.Panel | None = None,
    pool: Executor | None = None,
) -> StudyResult:
    """One study; ``base`` is a panel from ``study_panel`` to use instead of a new one,
    ``pool`` the threads that fits are submitted from, if studies share them."""
    names = [M.canonical(m) for m in (ALL_MODELS if cfg.models == ("all",) else cfg.models)]
    p = base or study_panel(spark, data_dir, cfg)
    feats, split = prepare(p, cfg)
    scaler = V.fit_standard_scaler(split.where(F.col("split") == "train"), feats)
    scaled = [f"{c}_s" for c in feats]
    # Stored once more, so that the many fits read plain columns.
    rows = materialize(scaler.transform(split))
    train = rows.where(F.col("split") == "train")

    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    linear = {"linear_regression": 0.0, "ridge_regression": cfg.ridge_alpha}
    trees = [nm for nm in names if nm not in linear]
    models: dict[str, PipelineModel] = {}
    fold_parts, imp_rows = [], []
    # Iterative fits on modest data are bound by job latency and single tasks, so all
    # fits share one pool: the final models, which take longest, go first.
    with (nullcontext(pool) if pool else ThreadPoolExecutor(max(1, cfg.parallelism)) as fits,
          ThreadPoolExecutor(len(names)) as waiting):
        final = [fits.submit(M.fit, nm, train, scaled, "y", **cfg.model_params(nm)) for nm in reversed(trees)]
        tree_folds = [waiting.submit(_fit_folds, train, nm, scaled, cfg, fits) for nm in trees]
        if len(trees) < len(names):
            chosen = {nm: linear[nm] for nm in names if nm in linear}
            exact, metrics = _fit_linear(rows, scaled, counts.get("train", 0), cfg.cv_folds, chosen)
            fold_parts.append(metrics)
            for name, model in exact.items():
                models[name] = PipelineModel([model.transformer()])
                imp_rows += [(name, f, abs(float(c))) for f, c in zip(feats, model.coefficients)]
        fold_parts += [f.result() for f in tree_folds]
        for name, f in zip(trees, reversed(final)):
            models[name] = f.result()
            imp_rows += [(name, f, v) for f, v in M.coefficients(models[name], feats)]
    pred_parts = [
        model.transform(rows).select(
            F.lit(name).alias("model"), *KEYS, "split", F.col("y").alias("y_true"), F.col("prediction").alias("y_pred")
        ) for name, model in models.items()
    ]

    # Stored, so that writing and reporting a run does not score its rows again.
    predictions = materialize(_stack(pred_parts))
    fold_metrics = materialize(_stack(fold_parts))
    split_metrics = E.regression_metrics(predictions, ["model", "split"])
    comparison = E.model_comparison(E.cv_summary(fold_metrics, scores=("r2", "rmse", "mae")), split_metrics,
                                    {n: M.family(n) for n in names})
    imp = spark.createDataFrame(imp_rows, "model string, feature string, importance double")
    ranked = imp.withColumn("rank", F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))
    summary_row = agg.dataset_summary(p.panel).first().asDict()
    summary = {
        "data": summary_row,
        "n_features": len(feats),
        "rows": counts,
    }
    return StudyResult(cfg, p.cohort, feats, rows, predictions, fold_metrics, comparison,
                       ranked, models, summary)


def growth_model_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the least-squares growth model, with the run written out."""
    res = run_study(spark, data_dir, StudyConfig(models=("linear_regression",)))
    write_run(res, run_dir(spark, "growth_study"))
    return res.predictions.where(F.col("split") == "test").select(
        "model", *KEYS, "y_true", "y_pred")


def growth_model_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four regressors compared on CV, train and test scores."""
    res = run_study(spark, data_dir, StudyConfig(models=("all",)))
    write_run(res, run_dir(spark, "growth_study"))
    return res.comparison


# The comparison runs: lags, windows, models, folds and leakage settings.
SWEEP = {
    "baseline_linear_minimal": dict(models=("linear_regression",), lags=(1,), windows=(4,)),
    "extended_all_models_lag1248": dict(models=("all",), lags=(1, 2, 4, 8), windows=(4, 8, 12)),
    "random_forest_10_folds": dict(models=("random_forest_regressor",), lags=(1, 2, 4),
                                   windows=(4, 8), folds=10),
    "with_leakage_comparison": dict(models=("all",), lags=(1, 2, 4), windows=(4, 8), leak=True),
}


def sweep_configs(base: StudyConfig = StudyConfig()) -> dict[str, StudyConfig]:
    out = {}
    for run, s in SWEEP.items():
        feats = replace(base.features, lags=s["lags"], rolling_windows=s["windows"],
                        use_cumulative=True, include_cumulative_features=s.get("leak", False))
        out[run] = replace(base, models=s["models"], features=feats, cv_folds=s.get("folds", 5))
    return out


def experiment_sweep(spark: SparkSession, data_dir: str, base: StudyConfig = StudyConfig()) -> DataFrame:
    """Each sweep run's comparison table, stacked with a run label. The runs are
    independent studies of one panel and are submitted concurrently."""
    shared = study_panel(spark, data_dir, base)

    def one(item):
        run, cfg = item
        res = run_study(spark, data_dir, cfg, shared, fits)
        table = res.comparison.select(F.lit(run).alias("run"), "*",
                                      F.lit(len(res.feature_names)).alias("n_features"))
        return materialize(table)

    with ThreadPoolExecutor(base.parallelism) as fits, ThreadPoolExecutor(len(SWEEP)) as runs:
        parts = list(runs.map(one, sweep_configs(base).items()))
    return _stack(parts)


def write_run(res: StudyResult, out: str) -> None:
    """Predictions, comparison, fold scores and importances as tables; cohort,
    feature list and run summary as a nested JSON document; models saved."""
    res.predictions.write.parquet(f"{out}/predictions")
    res.comparison.write.parquet(f"{out}/comparison")
    res.fold_metrics.write.parquet(f"{out}/cv_folds")
    res.importances.write.parquet(f"{out}/feature_importance")
    for name, model in res.models.items():
        M.save(model, f"{out}/models/{name}")
    R.write_run_results(run_document(res), f"{out}/results")


def run_document(res: StudyResult) -> DataFrame:
    """One nested row: config, data summary, cohort, features and per-model scores."""
    cohort = [r["artist_id"] for r in res.cohort.select("artist_id").collect()]
    return R.run_document(res.cohort.sparkSession, asdict(res.config), res.summary["data"], cohort,
                          res.feature_names, res.comparison)
