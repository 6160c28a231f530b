"""Jobs that write and read back: tables, saved models, run results, clean feeds.

Everything is written below the session's shared checkpoint folder, in a
fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from panelcast.operators import evaluation as E
from panelcast.operators.aggregates import dataset_summary
from panelcast.operators import models as M
from panelcast.operators import validation as V
from panelcast.operators import windows as W
from panelcast.plans import lagmodel as LM
from panelcast.plans.features import FeatureConfig, engineer_features
from panelcast.plans.loading import cohort, load_stream_weeks
from panelcast.plans.panel import ROW_ORDER, weekly_panel
from panelcast.session import run_dir
from panelcast.sources import feeds
from panelcast.sources import results as R
from panelcast.sources.schemas import FEEDS
from panelcast.spec import PanelSpec

SERIES_SCHEMA = StructType([
    StructField("artist_id", LongType()), StructField("week", StringType()),
    StructField("week_start_date", DateType()), StructField("number_of_streams", LongType()),
    StructField("cleaned_cumulative_spotify_streams", LongType()),
])


def write_panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays series written as headed CSV and as Parquet, read back with the
    same declared schema; returns the text copy."""
    text, _ = write_series_tables(load_stream_weeks(spark, data_dir), run_dir(spark, "panel_table"))
    return text


def write_series_tables(rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` as headed CSV (no index column) and as Parquet; both read
    back with the declared series schema."""
    spark = rows.sparkSession
    # Values are written as they are: Spark's CSV writer would trim blanks.
    (rows.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{out}/text"))
    rows.write.parquet(f"{out}/columnar")
    text = spark.read.schema(SERIES_SCHEMA).option("header", True).csv(f"{out}/text")
    return text, spark.read.schema(SERIES_SCHEMA).parquet(f"{out}/columnar")


# Log-plays lag set: non-negative plays, v = ln(1 + plays), lags of v.
LOG_SERIES = PanelSpec(order=("week_start_date", "v"))
V_LAGS = ["v_lag1", "v_lag2", "v_lag4"]


def log_lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_stream_weeks(spark, data_dir).where(F.col("number_of_streams") >= 0)
    s = s.select("artist_id", "week", "week_start_date", F.log1p(F.col("number_of_streams").cast("double")).alias("v"))
    s = W.add_lags(s, LOG_SERIES, ["v"], (1, 2, 4), name="v_lag{k}")
    return s.dropna(subset=V_LAGS)


def _fit_save_reload(spark, rows: DataFrame, name: str, out: str, **params):
    scaler = V.fit_standard_scaler(rows, V_LAGS)
    model = M.fit(name, rows, [f"{c}_s" for c in V_LAGS], "v", scaler=scaler, to_save=True, **params)
    M.save(model, f"{out}/model")
    return model, M.load(f"{out}/model")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-tree forest with its scaler saved, reloaded from storage, and both
    scored on every row; the reloaded scores equal the originals."""
    out = run_dir(spark, "model_round_trip")
    rows = log_lag_rows(spark, data_dir)
    before, after = _fit_save_reload(spark, rows, "random_forest_regressor", out, n_estimators=20, seed=42)
    first = before.transform(rows).select(*rows.columns, F.col("prediction").alias("y_before"))
    return after.transform(first).select(
        "artist_id", "week", F.col("v").alias("y_true"), "y_before", F.col("prediction").alias("y_after"))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares model with its scaler saved, reloaded and applied to each
    artist's latest week; the predictions are written as a table."""
    out = run_dir(spark, "score_saved_model")
    rows = log_lag_rows(spark, data_dir)
    _, loaded = _fit_save_reload(spark, rows, "linear_regression", out)
    latest = rows.withColumn("_last", F.max("week_start_date").over(Window.partitionBy("artist_id")))
    latest = latest.where(F.col("week_start_date") == F.col("_last"))
    scored = loaded.transform(latest).select(
        "artist_id", "week", F.col("v").alias("y_true"), F.col("prediction").alias("y_pred"))
    scored.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def ingest_weekly_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed read with its declared schema (NaN as NULL) and split: valid rows to a
    clean table, rows without artist or date to a quarantine table (as JSON text with the
    feed name). Returns counts per feed, taken while the clean table is written."""
    return ingest(spark, data_dir, run_dir(spark, "ingest"))


def ingest(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """``ingest_weekly_feeds`` into the folders clean and quarantine below ``out``."""
    counts = []
    for table, schema in FEEDS.items():
        df = feeds.read_feed(spark, data_dir, table, nan_as_null=True, required=table == "artist_mstreams_week")
        if df is None:
            continue
        dcol = next((c for c in ("week_start_date", "start_date") if c in schema.fieldNames()), None)
        valid = F.col("artist_id").isNotNull()
        if dcol is not None:
            valid = valid & F.col(dcol).isNotNull()
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("all"), F.count_if(valid).alias("valid")).where(valid).write.parquet(
            f"{out}/clean/{table}"
        )
        df.where(~valid).select(
            F.lit(table).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row")
        ).write.mode("append").parquet(f"{out}/quarantine")
        counts.append((table, seen.get["all"], seen.get["valid"], seen.get["all"] - seen.get["valid"]))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_valid bigint, rows_invalid bigint")


def engineer_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel widened with the cumulative label and all features; ``feature_names``
    lists the columns to model with."""
    return engineer_features(weekly_panel(spark, data_dir).panel, ROW_ORDER, FeatureConfig())[0]


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature list of ``engineer_growth_features``, numbered from 1."""
    _, names = engineer_features(weekly_panel(spark, data_dir).panel, ROW_ORDER, FeatureConfig())
    return spark.createDataFrame(list(enumerate(names, 1)), "position int, feature_name string")


RESULT_MODELS = ("linear_regression", "ridge_regression")


def _lag_run(spark: SparkSession, data_dir: str):
    ms = LM.modelling_set(spark, data_dir)
    comparison = LM.compare_models(ms, RESULT_MODELS, 5, LM.MODEL_PARAMS)
    summary = load_stream_weeks(spark, data_dir)
    data = dataset_summary(summary).first().asDict()
    ids = [r["artist_id"] for r in cohort(spark, data_dir).collect()]
    config = {"models": list(RESULT_MODELS), "features": LM.LAGS, "label": "target_log",
              "test_size": 0.2, "cv_folds": 5}
    return R.run_document(spark, config, data, ids, LM.SCALED, comparison)


def write_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run summary written as a nested JSON document and read back."""
    path = f"{run_dir(spark, 'run_results')}/results"
    R.write_run_results(_lag_run(spark, data_dir), path)
    return R.read_run_results(spark, path)


def reload_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written run results read back and turned into the comparison table."""
    path = f"{run_dir(spark, 'run_results')}/results"
    R.write_run_results(_lag_run(spark, data_dir), path)
    return R.comparison_from_results(R.read_run_results(spark, path))


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostic tables of a finished least-squares run, stacked long:
    table, item, metric, value."""
    ms = LM.modelling_set(spark, data_dir).stored()
    model = M.fit("linear_regression", ms.train, LM.SCALED, "target_log")
    test = M.predict(model, ms.test, LM.KEYS, "target_log")
    corr = E.feature_correlations(ms.train, LM.SCALED, "target_log")
    top = [r["feature"] for r in corr.collect()][:6]
    trends = E.feature_trends(ms.train, top, "target_log")
    hist = E.residual_histogram(test)
    ent = E.entity_errors(test)
    per = E.period_errors(test)
    imps = []
    for name in LM.REGRESSION_MODELS:
        m = model if name == "linear_regression" else M.fit(
            name, ms.train, LM.SCALED, "target_log", **LM.MODEL_PARAMS.get(name, {}))
        imps += [(name, f, v) for f, v in (M.coefficients(m, LM.SCALED) or [])]
    comp = E.importance_comparison(spark.createDataFrame(imps, "model string, feature string, importance double"))

    def long(df: DataFrame, table: str, item: str, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(table).alias("table"), F.col(item).cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("double").alias("value"))
                                for m in metrics])).alias("x"),
        ).select("table", "item", "x.metric", "x.value")

    parts = [
        long(corr, "feature_correlations", "feature", ["correlation", "abs_correlation"]),
        long(trends, "feature_trends", "feature", ["slope", "intercept", "x_min", "x_max"]),
        long(hist, "residual_histogram", "bin", ["bin_lo", "bin_hi", "count"]),
        long(ent, "entity_errors", "artist_id", ["n", "mae", "r2"]),
        long(per, "period_errors", "week", ["n", "mae", "rmse"]),
        long(comp, "importance_comparison", "feature", [c for c in comp.columns if c != "feature"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

