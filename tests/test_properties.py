"""Properties: window features equal pandas expressions we write ourselves, results
do not depend on input order or partitioning, and plans stay in the JVM."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import windows as W
from panelcast.plans import loading, series
from panelcast.spec import PanelSpec
from tests.oracle import rows_of

SPEC = PanelSpec(entity="e", order=("t",))
values = st.lists(st.one_of(st.none(), st.sampled_from([0, 1, 5, -3, 10, 250])), min_size=1, max_size=14)


def pandas_features(xs: list) -> pd.DataFrame:
    s = pd.Series(xs, dtype="float64")
    f = s.ffill()
    prev = f.shift(1)
    growth = (f / prev - 1).replace([np.inf, -np.inf], np.nan)
    growth[(prev == 0) | prev.isna() | f.isna()] = np.nan
    need = lambda n: max(1, int(n * 0.5))
    out = pd.DataFrame({
        "run": s.cumsum().where(s.notna()),
        "lag2": s.shift(2),
        "mean4": s.shift(1).rolling(4, min_periods=need(4)).mean(),
        "std4": s.shift(1).rolling(4, min_periods=need(4)).std(),
        "growth": growth.clip(-10, 10),
    })
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(xs=values)
def test_window_features_equal_pandas(spark, xs):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(xs)], "e int, t int, x bigint")
    df = df.select("*", W.running_total("x", SPEC).alias("run"))
    df = W.add_lags(df, SPEC, ["x"], (2,), name="lag2")
    df = W.add_rolling(df, SPEC, ["x"], (4,))
    df = W.add_growth(df, SPEC, ["x"], (1,), name="growth")
    got = df.orderBy("t").toPandas().rename(columns={"x_roll4_mean": "mean4", "x_roll4_std": "std4"})
    want = pandas_features(xs)
    for c in want.columns:
        g, w = got[c].astype("float64").to_numpy(), want[c].to_numpy()
        assert np.array_equal(np.isnan(g), np.isnan(w)), c
        np.testing.assert_allclose(g[~np.isnan(g)], w[~np.isnan(w)], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("job", [series.lag_features, series.momentum, series.cumulative_sum])
def test_results_ignore_input_order_and_partitioning(spark, sf001, job, monkeypatch):
    base = rows_of(job(spark, sf001).collect())
    original = loading.read_feed

    def shuffled(*a, **k):
        df = original(*a, **k)
        return None if df is None else df.repartition(13).orderBy(F.rand(7))

    monkeypatch.setattr(loading, "read_feed", shuffled)
    monkeypatch.setattr("panelcast.sources.feeds.read_feed", shuffled)
    assert rows_of(job(spark, sf001).collect()) == base


@pytest.mark.parametrize("job", [series.growth_features, series.next_week_growth_label,
                                 loading.load_market_counts, loading.join_coverage])
def test_plans_have_no_python_evaluation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
