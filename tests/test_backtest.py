"""Backtests learn from earlier rows only; penalties are scored as by closed-form fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.leastsquares import block_factors
from panelcast.plans import backtest as B
from panelcast.plans import panel as P


def small_panel(spark, late: float):
    """40 made-up rows of 4 artists; the values of the last 10 are multiplied by ``late``."""
    rng = np.random.default_rng(7)
    values = rng.integers(1, 100, (40, 2)).astype(float)
    values[30:] *= late
    gone = rng.random((40, 2)) < 0.4
    rows = [(i, i % 4, *[None if g else float(v) for v, g in zip(vs, gs)]) for i, (vs, gs) in enumerate(zip(values, gone))]
    df = spark.createDataFrame(rows, "row_pos long, artist_id long, ages_13_17 double, max_following double")
    others = [c for c in (*P.DEMOGRAPHIC, *P.SOCIAL, *P.ACTIVITY) if c not in df.columns]
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in others]), rows


def test_repairs_come_from_earlier_rows(spark):
    blocks = B.Blocks(("0", "test"), (10, 30), (20, 40))
    df, rows = small_panel(spark, 1.0)
    got = {(r.block, r.row_pos): r for r in B.repaired_per_block(df, blocks).collect()}
    for block, start in enumerate(blocks.starts):
        train = [r for r in rows if r[0] < start]
        means = {a: np.mean([r[2] for r in train if r[1] == a and r[2] is not None] or [np.nan]) for a in range(4)}
        ages = [means[r[1]] if r[2] is None else r[2] for r in rows]
        median = np.nanmedian(ages[:start])
        carried = [next((e[3] for e in reversed(rows[: r[0] + 1]) if e[1] == r[1] and e[3] is not None), np.nan) for r in rows]
        for pos in range(40):
            want = (median if np.isnan(ages[pos]) else ages[pos], np.nanmedian(carried[:start]) if np.isnan(carried[pos]) else carried[pos])
            assert (got[block, pos].ages_13_17, got[block, pos].max_following) == pytest.approx(want)
    changed = {(r.block, r.row_pos): r for r in B.repaired_per_block(small_panel(spark, 1000.0)[0], blocks).collect()}
    assert all(changed[key] == r for key, r in got.items() if key[1] < 30)


def test_penalties_are_scored_as_by_closed_form(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 3))
    y = x @ [1.0, 0.2, 0.0] + rng.normal(size=400) + 5
    df = spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))], ["i", "a", "b", "c", "y"])
    held = block_factors(df, ["a", "b", "c"], "y", F.floor(F.col("i") / 100))
    table = B.penalty_scores([held[0], held[1], held[2]], held[3], (0.1, 10.0, 1000.0))

    def error(n, a, b, penalty):
        m = x[:n].mean(0)
        w = np.linalg.solve((x[:n] - m).T @ (x[:n] - m) + penalty * np.eye(3), (x[:n] - m).T @ y[:n])
        return np.sqrt(np.mean((y[a:b] - (x[a:b] - m) @ w - y[:n].mean()) ** 2))

    for penalty, mean, deviation, test_rmse, _, chosen in table:
        folds = [error(100, 100, 200, penalty), error(200, 200, 300, penalty)]
        assert (mean, deviation, test_rmse) == pytest.approx((np.mean(folds), np.std(folds), error(300, 300, 400, penalty)))
        assert chosen == (mean == min(row[1] for row in table))
