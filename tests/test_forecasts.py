"""Forecasts, bands and cohorts equal plain loops over the same rows."""

from __future__ import annotations

import itertools

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelcast.operators.clusters import fit_clusters
from panelcast.plans import bands, cohorts, forecasts
from panelcast.plans.loading import load_social_weeks, load_stream_weeks


def lstsq(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


@pytest.fixture(scope="module")
def series(spark, sf0001):
    s = load_stream_weeks(spark, sf0001).toPandas().dropna(subset=["number_of_streams"])
    s["v"] = np.log1p(s.number_of_streams.astype(float).clip(lower=0))
    return s


def test_horizons(spark, sf0001, series):
    weeks = sorted(series.week.unique())
    late = weeks[int(0.8 * len(weeks))]
    got = forecasts.multi_horizon_forecast(spark, sf0001).toPandas()
    for horizon in (1, 4, 8):
        train, test, last = [], [], {}
        for artist, g in series.groupby("artist_id"):
            g = g.sort_values(["week_start_date", "number_of_streams"])
            v, w = g.v.to_numpy(), g.week.to_numpy()
            for i in range(4, len(v)):
                x = [v[i], v[i - 1], v[i - 2], v[i - 4]]
                if i + horizon < len(v):
                    if w[i + horizon] < late:
                        train.append([*x, v[i + horizon]])
                    if w[i] >= late:
                        test.append([*x, v[i + horizon]])
            if len(v) > 4:
                last[artist] = x
        train, test = np.array(train), np.array(test)
        b = lstsq(train[:, :-1], train[:, -1])
        error = test[:, -1] - b[0] - test[:, :-1] @ b[1:]
        own = got[got.horizon == horizon]
        assert {r.artist_id: r.y_pred for r in own.itertuples()} == pytest.approx({a: b[0] + np.dot(x, b[1:]) for a, x in last.items()})
        assert own.test_rmse.iloc[0] == pytest.approx(np.sqrt((error**2).mean()))
        assert own.test_r2.iloc[0] == pytest.approx(1 - (error**2).sum() / ((test[:, -1] - test[:, -1].mean()) ** 2).sum())


def test_weekly_retraining(spark, sf0001, series):
    v = series.groupby(["artist_id", "week"]).v.max().reset_index().sort_values(["artist_id", "week"])
    for k in (1, 2, 4):
        v[f"lag{k}"] = v.groupby("artist_id").v.shift(k)
    weeks, rows, x = sorted(v.week.unique()), v.dropna(), ["lag1", "lag2", "lag4"]
    got = forecasts.weekly_retraining_backtest(spark, sf0001).toPandas().set_index("week")
    assert sorted(got.index) == sorted(w for w in rows.week.unique() if w >= weeks[52])
    for week in got.index[::40]:
        here = rows[rows.week == week]
        for name, train in (("retrained", rows[rows.week < week]), ("frozen", rows[rows.week < weeks[52]])):
            b = lstsq(train[x].to_numpy(), train.v.to_numpy())
            error = here.v - b[0] - here[x].to_numpy() @ b[1:]
            assert got.loc[week, f"rmse_{name}"] == pytest.approx(np.sqrt((error**2).mean()))
        assert got.loc[week, "rmse_naive"] == pytest.approx(np.sqrt(((here.v - here.lag1) ** 2).mean()))


def test_ticket_demand_features(spark, sf0001):
    read = lambda t: duckdb.sql(f"select * from '{sf0001}/{t}.parquet'").df()
    monday = lambda d: (pd.to_datetime(d) - pd.Timestamp("1970-01-05")).dt.days // 7
    tickets = pd.concat([read(f"{s}secondaryticket_artist_dma_week") for s in "lt"]).dropna(subset=["artist_id", "dma_id", "start_date"])
    tickets["wk"] = monday(tickets.start_date)
    units = tickets.groupby(["artist_id", "dma_id", "wk"])[["st_num_tickets", "st_event_count"]].sum()
    plays = read("artist_mstreams_dma_week").dropna(subset=["artist_id", "dma_id", "week_start_date"])
    plays["wk"] = monday(plays.week_start_date)
    plays = plays.groupby(["artist_id", "dma_id", "wk"]).number_of_streams.sum().to_dict()
    social = load_social_weeks(spark, sf0001).toPandas().dropna()
    log = lambda v: np.log1p(max(v, 0))
    want = []
    for (artist, dma, wk), u in units.iterrows():
        year, week, _ = (pd.Timestamp("1970-01-05") + pd.Timedelta(weeks=wk)).isocalendar()
        name = f"{year}-W{week:02d}"
        before = social[(social.artist_id == artist) & (social.week < name)]
        following = before[before.week == before.week.max()].max_following.max() if len(before) else 0
        heard = [sum(plays.get((artist, dma, wk - k), 0) for k in range(a, a + 4)) for a in (1, 5)]
        want.append((artist, dma, name, *map(log, [u.st_num_tickets, u.st_event_count, *heard, following])))
    got = sorted(map(tuple, forecasts.demand_rows(spark, sf0001).collect()))
    assert len(got) == len(want)
    for g, w in zip(got, sorted(want)):
        assert g[:3] == w[:3] and g[3:] == pytest.approx(w[3:])
    scored = forecasts.event_demand_forecast(spark, sf0001).toPandas()
    rows = pd.DataFrame(got).sort_values([2, 0, 1])
    cut = int(0.8 * len(rows))
    b = lstsq(rows.iloc[:cut, 4:].to_numpy(), rows.iloc[:cut, 3].to_numpy())
    np.testing.assert_allclose(
        scored.sort_values(["week", "artist_id", "dma_id"]).y_pred, b[0] + rows.iloc[cut:, 4:].to_numpy() @ b[1:], rtol=1e-7
    )


def test_bands_reach_the_minimum(spark, sf0001):
    rows = bands.banded_rows(spark, sf0001).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    design = lambda d: np.column_stack([d[bands.SCALED].to_numpy(), np.ones(len(d))])
    x, y = design(train), np.eye(3)[train.band]
    w, free = np.zeros((3, 5)), np.append(np.ones(4), 1e-9)
    for _ in range(60):
        p = np.exp(x @ w.T)
        p /= p.sum(axis=1, keepdims=True)
        slope = ((p - y).T @ x + w * free).ravel()
        bend = np.diag(np.tile(free, 3)) + 1e-9 * np.eye(15)
        for a, b in itertools.product(range(3), range(3)):
            bend[a * 5 : a * 5 + 5, b * 5 : b * 5 + 5] += (x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
        w -= np.linalg.solve(bend, slope).reshape(3, 5)
    want = np.exp(design(test) @ w.T)
    want /= want.sum(axis=1, keepdims=True)
    got = bands.growth_band_classifier(spark, sf0001).toPandas()
    p = got[["p_low", "p_middle", "p_high"]].to_numpy()
    np.testing.assert_allclose(np.sort(p, axis=0), np.sort(want, axis=0), atol=1e-6)
    assert (got.prediction == np.array(bands.BANDS)[p.argmax(axis=1)]).all()
    assert abs((train.band == 0).mean() - 1 / 3) < 0.01


def test_band_models_score_the_same_rows(spark, sf0001):
    got = bands.growth_band_models(spark, sf0001, trees=5).toPandas()
    p = got[["p_low", "p_middle", "p_high"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1) and (p >= 0).all()
    keys = {name: sorted(zip(g.artist_id, g.week, g.band)) for name, g in got.groupby("model")}
    assert len(keys) == 3 and keys["random_forest"] == keys["gradient_boosting"] == keys["logistic_regression"]
    assert (got.band == got.prediction).groupby(got.model).mean().min() > 1 / 3


def test_clusters_cost_little_more_than_the_best(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(8, 2))
    df = spark.createDataFrame([tuple(map(float, p)) for p in x for _ in range(2)], "x double, y double")
    cost = lambda own: sum(((x[own == c] - x[own == c].mean(0)) ** 2).sum() for c in set(own.tolist()))
    best = min(cost(np.array(own)) for own in itertools.product(range(3), repeat=8))
    centres = fit_clusters(df, "x", "y", 3)
    assert ((x[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum() <= best * 1.05
    assert len(fit_clusters(df.where("x > 99"), "x", "y", 3)) == 0 and len(fit_clusters(df.limit(2), "x", "y", 3)) <= 2


def test_cohorts_are_nearest_means(spark, sf0001):
    got = cohorts.artist_cohorts(spark, sf0001).toPandas()
    points = got[["popularity", "momentum"]].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    means = np.array([points[got.cohort == c].mean(0) for c in sorted(got.cohort.unique())])
    gaps = ((points[:, None] - means[None]) ** 2).sum(axis=2)
    assert (gaps.argmin(axis=1) + 1 == got.cohort).all() and (np.diff(means[:, 0]) >= 0).all()


def test_demand_rows_do_not_depend_on_parts(spark, sf0001, monkeypatch):
    from panelcast.functions import positions

    whole = forecasts.demand_rows(spark, sf0001)
    monkeypatch.setattr(positions, "PART_ROWS", 500)
    dealt = forecasts.demand_rows(spark, sf0001)
    assert "REPARTITION_BY_NUM, " in dealt._jdf.queryExecution().toString()
    assert whole.count() == dealt.count() and whole.exceptAll(dealt).isEmpty()
