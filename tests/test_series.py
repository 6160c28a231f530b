"""Series window jobs against DuckDB, and hand-computed edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import windows as W
from panelcast.plans import series as S
from panelcast.plans import series_sql as Q
from panelcast.spec import PanelSpec
from tests.oracle import assert_matches

CASES = [
    (S.cumulative_sum, Q.RUNNING_PLAYS_SQL),
    (S.lag_features, Q.LAGGED_PLAYS_FOLLOWING_SQL),
    (S.rolling_mean, Q.TRAILING_MEAN_SQL),
    (S.rolling_std, Q.TRAILING_STD_SQL),
    (S.growth_pct, Q.PLAYS_GROWTH_SQL),
    (S.growth_log_diff, Q.LOG_GROWTH_SQL),
    (S.growth_features, Q.GROWTH_FEATURES_SQL),
    (S.acceleration, Q.ACCELERATION_SQL),
    (S.momentum, Q.MOMENTUM_SQL),
    (S.growth_target, Q.GROWTH_LABEL_SQL),
    (S.cumulative_target, Q.NEXT_RUNNING_TOTAL_SQL),
    (S.next_week_growth_label, Q.NEXT_GROWTH_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


SPEC = PanelSpec(entity="e", order=("t",))


def one_series(spark, values, dtype="bigint"):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], f"e int, t int, x {dtype}")


def column(df, name):
    return [r[name] for r in df.orderBy("t").collect()]


def test_running_total_resumes_after_null(spark):
    df = one_series(spark, [None, 10, None, 20, 0, 0, 5])
    out = df.select("*", W.running_total("x", SPEC).alias("c"))
    assert column(out, "c") == [None, 10, None, 30, 30, 30, 35]


def test_growth_forward_fills_and_clips(spark):
    df = one_series(spark, [None, 10, None, 20, 0, 0, 5])
    assert column(W.add_growth(df, SPEC, ["x"], name="g"), "g") == [None, None, 0.0, 1.0, -1.0, None, None]
    df = one_series(spark, [1, 100])
    assert column(W.add_growth(df, SPEC, ["x"], name="g"), "g") == [None, 10.0]


def test_rolling_mean_needs_half_the_window(spark):
    df = one_series(spark, [1, 2, 3, 4, 5, 6])
    out = W.add_rolling(df, SPEC, ["x"], (4,), ("mean",))
    assert column(out, "x_roll4_mean") == [None, None, 1.5, 2.0, 2.5, 3.5]


def test_unknown_growth_method_is_an_error(spark):
    with pytest.raises(ValueError):
        W.add_growth(one_series(spark, [1, 2]), SPEC, ["x"], method="ratio")


def test_lags_do_not_see_future_rows(spark):
    base = one_series(spark, [1, 2, 3, 4, 5, 6, 7, 8])
    changed = base.withColumn("x", F.when(F.col("t") >= 6, F.lit(999)).otherwise(F.col("x")))
    feats = lambda d: W.add_momentum(W.add_rolling(W.add_lags(d, SPEC, ["x"]), SPEC, ["x"]), SPEC, "x")
    a = [r for r in feats(base).orderBy("t").collect()][:6]
    b = [r for r in feats(changed).orderBy("t").collect()][:6]
    assert a == b
