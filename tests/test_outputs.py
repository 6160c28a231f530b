"""Round trips (tables, models, run results), feed ingest, features and the study."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import validation as V
from panelcast.plans import loading_sql, outputs, outputs_sql, study
from panelcast.plans.features import FeatureConfig, engineer_features
from panelcast.plans.loading import load_stream_weeks
from panelcast.plans.panel import ROW_ORDER, weekly_panel
from panelcast.sources import results as R
from panelcast.sources.feeds import read_feed
from tests.oracle import assert_matches, rows_of


def test_text_and_columnar_copies_round_trip(spark, sf001):
    rows = load_stream_weeks(spark, sf001)
    text, columnar = outputs.write_series_tables(rows, tempfile.mkdtemp(prefix="tables-") + "/out")
    assert_matches(text, loading_sql.STREAM_WEEKS_SQL, sf001)
    assert rows_of(columnar.collect()) == rows_of(rows.collect())
    assert text.schema == columnar.schema


def test_ingest_counts_match_duckdb(spark, sf001):
    assert_matches(outputs.ingest_weekly_feeds(spark, sf001), outputs_sql.FEED_COUNTS_SQL, sf001)


def test_ingest_on_odd_rows(spark, odd):
    assert_matches(outputs.ingest_weekly_feeds(spark, odd), outputs_sql.FEED_COUNTS_SQL, odd)


def test_ingest_keeps_every_row_somewhere(spark, odd, tmp_path):
    counts = {r.table_name: r for r in outputs.ingest(spark, odd, str(tmp_path)).collect()}
    for table, date in (("artist_mstreams_week", "week_start_date"), ("tsecondaryticket_artist_week", "start_date")):
        raw = read_feed(spark, odd, table, nan_as_null=True)
        valid = F.col("artist_id").isNotNull() & F.col(date).isNotNull()
        clean = spark.read.parquet(f"{tmp_path}/clean/{table}")
        assert rows_of(clean.collect()) == rows_of(raw.where(valid).collect()) and clean.count() == counts[table].rows_valid
        held = spark.read.parquet(f"{tmp_path}/quarantine").where(F.col("table_name") == table).select(F.from_json("row", raw.schema).alias("r"))
        assert rows_of(held.select("r.*").collect()) == rows_of(raw.where(~valid).collect())
        assert held.count() == counts[table].rows_invalid > 0


def test_reloaded_forest_predicts_the_same(spark, sf001):
    out = outputs.model_round_trip(spark, sf001)
    assert out.count() == outputs.log_lag_rows(spark, sf001).count()
    assert out.where(F.col("y_before") != F.col("y_after")).count() == 0


def test_saved_linear_model_scores_latest_weeks(spark, sf001):
    got = outputs.score_saved_model(spark, sf001).toPandas()
    pdf = outputs.log_lag_rows(spark, sf001).toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf[outputs.V_LAGS].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(X, pdf.v.to_numpy(), rcond=None)
    last = pdf[pdf.week_start_date == pdf.groupby("artist_id").week_start_date.transform("max")]
    want = np.sort(np.column_stack([np.ones(len(last)), last[outputs.V_LAGS].to_numpy(float)]) @ beta)
    np.testing.assert_allclose(np.sort(got.y_pred.to_numpy()), want, rtol=1e-7, atol=1e-7)
    assert got.artist_id.nunique() == last.artist_id.nunique()


@pytest.mark.parametrize("lags,windows,leak,expected", [
    # 15 key columns: a lag each, two statistics per window; 11 growing columns twice.
    ((1, 2, 4), (4, 8), False, 15 * (3 + 4) + 22),
    ((1,), (4,), False, 15 * (1 + 2) + 22),
    ((1, 2, 4, 8), (4, 8, 12), False, 15 * (4 + 6) + 22),
    ((1, 2, 4), (4, 8), True, 16 * (3 + 4) + 24),
])
def test_feature_counts_follow_the_column_rules(spark, sf001, lags, windows, leak, expected):
    cfg = FeatureConfig(lags=lags, rolling_windows=windows, include_cumulative_features=leak)
    _, names = engineer_features(weekly_panel(spark, sf001).panel, ROW_ORDER, cfg)
    assert len(names) == expected
    assert not any("number_of_streams" in n for n in names)
    assert "max_following_lag1" not in names


def test_study_writes_and_reloads_results(spark, sf001):
    res = study.run_study(spark, sf001, study.StudyConfig(models=("linear_regression",)))
    assert len(res.feature_names) == 127
    comp = res.comparison.collect()
    assert len(comp) == 1 and comp[0]["rank"] == 1 and comp[0]["family"] == "linear"
    n_rows = res.modelling.count()
    assert res.predictions.count() == n_rows
    path = tempfile.mkdtemp(prefix="run-") + "/results"
    R.write_run_results(study.run_document(res), path)
    back = R.comparison_from_results(R.read_run_results(spark, path)).collect()
    assert back[0]["model"] == "linear_regression"
    assert back[0]["test_r2"] == pytest.approx(comp[0]["test_r2"])
    folds = res.fold_metrics.collect()
    assert len(folds) == 5


def test_linear_fits_reach_the_least_squares_minimum(spark, sf0001):
    res = study.run_study(spark, sf0001, study.StudyConfig(models=("linear_regression",)))
    rows = res.modelling.toPandas().sort_values("row_pos")
    x, y = rows[[f"{c}_s" for c in res.feature_names]].to_numpy(float), rows.y.to_numpy()
    n = int((rows.split == "train").sum())
    folds = res.fold_metrics.toPandas().set_index("fold")

    def errors(a, b):
        """Of the rows before a, and of the rows a to b, by a fit to the former."""
        mean = x[:a].mean(0)
        w, *_ = np.linalg.lstsq(x[:a] - mean, y[:a] - y[:a].mean(), rcond=None)
        error = y[:b] - (x[:b] - mean) @ w - y[:a].mean()
        return error[:a], error[a:b]

    for fold, (a, b) in enumerate(V.fold_bounds(n, 5)):
        assert folds.loc[fold, "n"] == b - a
        assert folds.loc[fold, "mae"] == pytest.approx(np.abs(errors(a, b)[1]).mean(), rel=1e-4)
    inside, outside = errors(n, len(rows))
    scores = res.comparison.first()
    assert scores["train_rmse"] == pytest.approx(np.sqrt((inside**2).mean()), rel=1e-7)
    assert scores["test_rmse"] == pytest.approx(np.sqrt((outside**2).mean()), rel=1e-4)


def test_sweep_compares_every_run_and_model(spark, sf0001):
    few = study.StudyConfig(n_estimators=3, n_artists=20)
    got = study.experiment_sweep(spark, sf0001, few).toPandas()
    assert got.groupby("run").model.nunique().to_dict() == {
        "baseline_linear_minimal": 1, "extended_all_models_lag1248": 4, "random_forest_10_folds": 1, "with_leakage_comparison": 4,
    }
    scores = got[[c for c in got if c.endswith(("_rmse", "_mae", "_r2", "_mean", "_std"))]]
    assert np.isfinite(scores.to_numpy(float)).all()


def test_sweep_configs_cover_four_runs():
    cfgs = study.sweep_configs()
    assert len(cfgs) == 4
    assert cfgs["random_forest_10_folds"].cv_folds == 10
    assert cfgs["with_leakage_comparison"].features.include_cumulative_features
    assert replace(cfgs["baseline_linear_minimal"]).features.lags == (1,)


def test_labels_do_not_depend_on_row_order(spark, sf001):
    from panelcast.operators.impute import materialize

    panel = materialize(weekly_panel(spark, sf001).panel)
    label = FeatureConfig().label
    a, b = (
        engineer_features(panel.repartition(n).sortWithinPartitions(F.rand(n)), ROW_ORDER)[0].select("artist_id", "week", label)
        for n in (3, 7)
    )
    assert a.exceptAll(b).count() == 0


def test_feature_names_in_order(spark, sf001):
    names = [r.feature_name for r in outputs.feature_names(spark, sf001).orderBy("position").collect()]
    assert len(names) == 127 and names[0].endswith("_lag1")
    assert [n for n in names if "_lag" in n] == names[:45]
    assert [n for n in names if "_growth_" in n] == names[105:]
