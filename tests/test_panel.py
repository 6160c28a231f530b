"""The panel, its repair and the imputation jobs against DuckDB."""

from __future__ import annotations

import pytest

from panelcast.operators import impute as I
from panelcast.plans import imputation, imputation_sql, panel, panel_sql
from panelcast.spec import PanelSpec
from tests.oracle import assert_matches

CASES = [
    (panel.build_weekly_panel, panel_sql.WEEKLY_PANEL_SQL),
    (panel.build_imputed_panel, panel_sql.IMPUTED_PANEL_SQL),
    (panel.smart_impute_job, panel_sql.SMART_IMPUTE_SQL),
    (panel.panel_missing_profile, panel_sql.PANEL_MISSING_SQL),
    (imputation.impute_group_mean, imputation_sql.ARTIST_MEAN_THEN_MEDIAN_SQL),
    (imputation.impute_zero, imputation_sql.ZERO_FILLED_TICKETS_SQL),
    (imputation.impute_forward_fill, imputation_sql.FORWARD_FILLED_FOLLOWING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_panel_holds_cohort_artists_only(spark, sf001):
    p = panel.weekly_panel(spark, sf001)
    outside = p.panel.join(p.cohort, "artist_id", "left_anti").count()
    assert outside == 0 and p.cohort.count() <= 100


def test_forward_fill_then_median(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, 2, None, 8])], "e int, t int, x bigint")
    filled = I.fill_median(I.fill_forward(df, PanelSpec(entity="e", order=("t",)), ["x"]), ["x"])
    assert [r["x"] for r in filled.orderBy("t").collect()] == [2.0, 2.0, 2.0, 8.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, None)], "e int, t int, x double")
    out = I.fill_median(I.fill_group_mean(df, "e", ["x"]), ["x"])
    assert [r["x"] for r in out.collect()] == [None, None]
