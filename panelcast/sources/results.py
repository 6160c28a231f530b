"""The run summary as a nested JSON document: write it and read it back.

The document is one row: the run's config (as JSON text), a data summary,
the cohort, the feature list and a map from model name to its scores. Its
inputs are bounded (one row per model, at most ``n_artists`` ids), so it is
assembled on the driver and written with Spark's JSON writer.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCORES = ["cv_r2_mean", "cv_r2_std", "cv_rmse_mean", "cv_rmse_std", "train_rmse", "train_mae",
          "train_r2", "test_rmse", "test_mae", "test_r2"]
DATA = ["n_rows", "n_artists", "n_weeks", "first_week", "last_week"]
RUN_SCHEMA = (
    "config string, data struct<n_rows:bigint, n_artists:bigint, n_weeks:bigint, first_week:string, "
    "last_week:string>, cohort array<bigint>, features array<string>, models map<string, struct<"
    + ", ".join(f"{c}:double" for c in SCORES) + ">>"
)


def run_document(
    spark: SparkSession, config: dict, data: dict, cohort_ids: list[int], features: list[str],
    comparison: DataFrame,
) -> DataFrame:
    scores = {
        r["model"]: tuple(r[c] for c in SCORES)
        for r in comparison.select("model", *SCORES).collect()
    }
    row = (json.dumps(config, default=str, sort_keys=True), tuple(data[c] for c in DATA),
           sorted(cohort_ids), list(features), scores)
    return spark.createDataFrame([row], RUN_SCHEMA)


def write_run_results(doc: DataFrame, path: str) -> None:
    doc.coalesce(1).write.mode("errorifexists").json(path)


def read_run_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).json(path)


def comparison_from_results(doc: DataFrame) -> DataFrame:
    """The model comparison rebuilt from a results document, by test R-squared."""
    rows = doc.select(F.explode("models").alias("model", "s")).select("model", "s.*")
    w = Window.orderBy(F.desc_nulls_last("test_r2"), F.asc("model"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")
