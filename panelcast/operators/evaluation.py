"""Metrics, rankings and error diagnostics, each returned as a DataFrame.

All are single aggregations (optionally grouped), so they scale with the
prediction table and only their small results are ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import r2_from_sums


def _error_aggs(y: str, p: str) -> list:
    err = F.col(y) - F.col(p)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop(y).alias("_var"),
    ]


def _finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    n = F.col("n")
    return df.select(
        *keys, "n",
        F.sqrt(F.col("_sse") / n).alias("rmse"),
        (F.col("_sae") / n).alias("mae"),
        r2_from_sums(n, F.col("_sse"), F.col("_var") * n).alias("r2"),
    )


def regression_metrics(
    pred: DataFrame, group_by: Sequence[str] = (), y: str = "y_true", p: str = "y_pred",
    overall: str | None = None,
) -> DataFrame:
    """n, RMSE, MAE and R-squared, per group and optionally an overall row.

    R-squared is 1 - SSE / (n var_pop(y)): 1 when both are 0, 0 when only the
    spread is 0, NULL below two rows. Rows with a NULL value are skipped.
    """
    rows = pred.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    keys = list(group_by)
    out = _finish(rows.groupBy(*keys).agg(*_error_aggs(y, p)), keys)
    if overall is not None and keys:
        whole = _finish(rows.agg(*_error_aggs(y, p)), [])
        whole = whole.select(*[F.lit(overall).alias(k) for k in keys], *whole.columns)
        out = out.unionByName(whole)
    return out


def classification_metrics(pred: DataFrame, label: str = "up", prediction: str = "prediction") -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 (0 for a 0 denominator)."""
    cm = pred.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).count()
    tp = cm.where("t = p").select(F.col("t").alias("c"), F.col("count").alias("tp"))
    support = cm.groupBy(F.col("t").alias("c")).agg(F.sum("count").alias("support"))
    predicted = cm.groupBy(F.col("p").alias("c")).agg(F.sum("count").alias("predicted"))
    per = (support.join(predicted, "c", "full").join(tp, "c", "left").na.fill(0, ["support", "predicted", "tp"]))
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support").cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    per = per.select("support", "tp", prec.alias("pr"), rec.alias("re"), f1.alias("f1"))
    total = F.sum("support")
    return per.agg(
        total.alias("n"),
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("pr") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("re") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
    ).select(F.col("n").cast("bigint"), "accuracy", "precision", "recall", "f1")


def cv_summary(folds: DataFrame, model_col: str = "model", scores: Sequence[str] = ("r2", "rmse")) -> DataFrame:
    """Mean and population std of the per-fold scores per model."""
    return folds.groupBy(model_col).agg(*[
        stat(s).alias(f"cv_{s}_{name}") for s in scores
        for name, stat in (("mean", F.avg), ("std", F.stddev_pop))
    ])


def quality_band(r2) -> F.Column:
    return (F.when(r2 >= 0.7, "excellent").when(r2 >= 0.5, "good").when(r2 >= 0.3, "moderate")
            .otherwise("weak"))


def model_comparison(cv: DataFrame, split_metrics: DataFrame, families: dict[str, str]) -> DataFrame:
    """One row per model: CV, train and test scores, rank by test R-squared, marks, band.

    ``split_metrics`` has model, split, rmse, mae, r2. The table has one row
    per model, so the ranking windows run on a handful of rows.
    """
    wide = split_metrics.groupBy("model").agg(*[
        F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}")
        for s in ("train", "test") for m in ("rmse", "mae", "r2")
    ])
    table = cv.join(wide, "model", "full")
    fam = F.create_map(*[x for k, v in families.items() for x in (F.lit(k), F.lit(v))])
    by_r2 = Window.orderBy(F.desc_nulls_last("test_r2"), F.asc("model"))
    by_rmse = Window.orderBy(F.asc_nulls_last("test_rmse"), F.asc("model"))
    ranked = table.select(
        "*", F.row_number().over(by_r2).cast("int").alias("rank"),
        F.row_number().over(by_rmse).alias("_rr"),
    )
    return ranked.select(
        "model", *[c for c in cv.columns if c != "model"],
        "train_rmse", "train_mae", "train_r2", "test_rmse", "test_mae", "test_r2", "rank",
        (F.col("rank") == 1).alias("best_r2"), (F.col("_rr") == 1).alias("best_rmse"),
        F.element_at(fam, F.col("model")).alias("family"), quality_band(F.col("test_r2")).alias("band"),
    ).orderBy("rank")


def importance_table(spark: SparkSession, pairs: list[tuple[str, float]] | None, top_n: int = 20) -> DataFrame:
    """feature, importance, rank (largest first, ties by name); empty if ``pairs`` is None."""
    schema = "feature string, importance double, rank int"
    if not pairs:
        return spark.createDataFrame([], schema)
    ordered = sorted(pairs, key=lambda fv: (-fv[1], fv[0]))[:top_n]
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ordered)], schema)


def importance_comparison(importances: DataFrame, union_top: int = 15, lookup_top: int = 20,
                          keep: int = 15) -> DataFrame:
    """Union of each model's top ``union_top`` features; each model's score if the
    feature is in its top ``lookup_top`` (else 0); the ``keep`` highest means.

    ``importances`` has model, feature, importance.
    """
    w = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))
    ranked = importances.withColumn("_r", F.row_number().over(w))
    chosen = ranked.where(F.col("_r") <= union_top).select("feature").distinct()
    models = sorted(r["model"] for r in importances.select("model").distinct().collect())
    scores = ranked.where(F.col("_r") <= lookup_top).join(chosen, "feature", "left_semi")
    wide = chosen.join(
        scores.groupBy("feature").pivot("model", models).agg(F.first("importance")), "feature", "left"
    ).na.fill(0.0, models)
    mean = sum((F.col(f"`{m}`") for m in models), F.lit(0.0)) / F.lit(float(max(len(models), 1)))
    return wide.withColumn("mean_importance", mean).orderBy(
        F.desc("mean_importance"), F.asc("feature")).limit(keep)


def feature_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson r of each feature with the label (NULL if either is constant), by |r|."""
    features = list(features)
    y = F.col(label)
    stats = df.agg(*[
        F.try_divide(F.covar_samp(f, label), F.stddev_samp(f) * F.stddev_samp(y)).alias(f"c{i}")
        for i, f in enumerate(features)
    ])
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("correlation"))
        for i, f in enumerate(features)
    ])).alias("x")).select("x.feature", "x.correlation")
    return long.select(
        "feature", "correlation", F.abs("correlation").alias("abs_correlation"),
        F.when(F.col("correlation") > 0, "Positive").otherwise("Negative").alias("contribution_type"),
    ).orderBy(F.desc_nulls_last("abs_correlation"), F.asc("feature"))


def feature_trends(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Least-squares line of the label on each feature, with the feature's range."""
    features = list(features)
    stats = df.agg(*[
        F.struct(
            F.try_divide(F.covar_pop(f, label), F.var_pop(f)).alias("slope"),
            F.avg(label).alias("my"), F.avg(f).alias("mx"),
            F.min(f).cast("double").alias("x_min"), F.max(f).cast("double").alias("x_max"),
        ).alias(f"s{i}") for i, f in enumerate(features)
    ])
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"s{i}.*")) for i, f in enumerate(features)
    ])).alias("x")).select("x.*")
    return long.select(
        "feature", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
        "x_min", "x_max",
    )


def residual_histogram(pred: DataFrame, bins: int = 50, y: str = "y_true", p: str = "y_pred") -> DataFrame:
    """Residual counts in ``bins`` equal-width bins from min to max; the maximum
    falls in the last bin; empty bins are listed."""
    spark = pred.sparkSession
    r = (F.col(y) - F.col(p)).alias("r")
    res = pred.select(r).where(F.col("r").isNotNull())
    row = res.agg(F.min("r").alias("lo"), F.max("r").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    b = F.least(F.floor((F.col("r") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = res.groupBy(F.greatest(b, F.lit(1)).alias("bin")).count()
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(w)).alias("bin_lo"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("bin_hi"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    ).orderBy("bin")


def entity_errors(pred: DataFrame, entity: str = "artist_id", top: int = 8) -> DataFrame:
    """n, MAE and R-squared for the ``top`` entities with most rows (ties by id)."""
    m = regression_metrics(pred, [entity])
    return m.orderBy(F.desc("n"), F.asc(entity)).limit(top).select(entity, "n", "mae", "r2")


def entity_series(
    pred: DataFrame, entities: DataFrame, entity: str = "artist_id", period: str = "week",
) -> DataFrame:
    """Predictions of the listed entities, numbered from 1 by period, truth and prediction."""
    place = F.row_number().over(Window.partitionBy(entity).orderBy(period, "y_true", "y_pred"))
    return pred.join(entities.select(entity), entity, "left_semi").select(
        entity, place.cast("bigint").alias("position"), period, "y_true", "y_pred")


def period_errors(pred: DataFrame, period: str = "week") -> DataFrame:
    """n, MAE and RMSE per period."""
    return regression_metrics(pred, [period]).select(period, "n", "mae", "rmse")
