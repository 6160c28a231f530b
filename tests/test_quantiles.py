"""Exact quantiles through the bracket rounds equal NumPy's linear quantiles."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.functions.quantiles import approx_quantiles, exact_quantiles
from panelcast.functions.positions import with_row_position


@pytest.mark.parametrize("max_collect", [50, 1000, 10**6])
def test_bracket_rounds_match_numpy(spark, max_collect):
    rng = np.random.default_rng(3)
    heavy = rng.choice([0, 0, 0, 7, 7, 100], size=4000)  # many repeats
    spread = rng.normal(0, 1e6, size=4000).round(2)
    rows = [(int(h) if i % 17 else None, float(s)) for i, (h, s) in enumerate(zip(heavy, spread))]
    df = spark.createDataFrame(rows, "h bigint, s double").repartition(6)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["h", "s"], probs, accuracy=200, max_collect=max_collect)
    h = np.array([r[0] for r in rows if r[0] is not None], dtype=float)
    s = np.array([r[1] for r in rows])
    np.testing.assert_allclose(got["h"], np.quantile(h, probs), rtol=1e-12)
    np.testing.assert_allclose(got["s"], np.quantile(s, probs), rtol=1e-9)


def test_all_null_column_has_no_quantiles(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5]) == {"x": [None]}
    assert approx_quantiles(df, ["x"], [0.5]) == {"x": [None]}


def test_row_positions_cover_every_row_once(spark):
    df = spark.range(5000).selectExpr("id % 97 AS k", "id").repartition(9)
    pos = with_row_position(df, ["k", "id"]).collect()
    assert sorted(r["row_pos"] for r in pos) == list(range(5000))
    by_pos = sorted(pos, key=lambda r: r["row_pos"])
    keys = [(r["k"], r["id"]) for r in by_pos]
    assert keys == sorted(keys)


def test_gathers_stay_bounded_where_one_value_fills_half(spark, monkeypatch):
    rng = np.random.default_rng(9)
    x = np.concatenate((np.zeros(20_000), rng.permutation(20_000) + 1.0))
    df = spark.createDataFrame([(float(v),) for v in x], "x double").repartition(4)
    gathered = []
    collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: gathered.append(out := collect(self)) or out)
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.500013, 0.9], accuracy=100, max_collect=500)
    np.testing.assert_allclose(got["x"], np.quantile(x, [0.25, 0.5, 0.500013, 0.9]))
    assert max(map(len, gathered), default=0) <= 500 * 8
