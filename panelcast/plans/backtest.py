"""Backtests of the growth study: what its ridge model would have forecast at the time,
and which penalty suits it."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.positions import with_row_position
from panelcast.operators import evaluation as E
from panelcast.operators import validation as V
from panelcast.operators import windows as W
from panelcast.operators.impute import fill_forward, fill_group_mean, fill_median_by_block, fill_zero, materialize
from panelcast.operators.leastsquares import Factor, block_factors, block_predictions, merge
from panelcast.plans import panel as P
from panelcast.plans import study
from panelcast.plans.features import engineer_features
from panelcast.spec import PanelSpec

# Trailing deviations of a constant come out as rounding errors, up to about this size.
LEAST_DEVIATION = 1e-6
PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0, 10_000.0, 100_000.0)


@dataclass(frozen=True)
class Blocks:
    """Which rows each backtest trains on (those before its start) and scores."""

    names: tuple[str, ...]
    starts: tuple[int, ...]
    ends: tuple[int, ...]

    def of(self, values: tuple[int, ...]):
        return F.element_at(F.array(*map(F.lit, values)), F.col("block") + 1)


def backtest_blocks(n: int, cfg: study.StudyConfig) -> Blocks:
    """The validation folds over the earlier rows, and the test rows."""
    cut = int(n * (1 - cfg.test_size))
    folds = V.fold_bounds(cut, cfg.cv_folds)
    return Blocks(
        (*map(str, range(cfg.cv_folds)), "test"), (*[a for a, _ in folds], cut), (*[b for _, b in folds], n)
    )


def repaired_per_block(panel: DataFrame, blocks: Blocks) -> DataFrame:
    """One copy of ``panel`` (with row_pos) per backtest, each repaired by the means and
    medians of its own training rows. Values carried forward come from earlier rows
    anyway, so they are the same in all copies."""
    by_artist = PanelSpec(order=("row_pos",))
    known = fill_zero(fill_forward(panel, by_artist, P.SOCIAL), P.ACTIVITY)
    known = W.add_next_value(known, by_artist, "row_pos", "label_pos")
    copies = known.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(len(blocks.names) - 1))))
    trains = F.col("row_pos") < blocks.of(blocks.starts)
    filled = materialize(fill_group_mean(copies, ["block", "artist_id"], P.DEMOGRAPHIC, trains))
    return fill_median_by_block(filled, [*P.DEMOGRAPHIC, *P.SOCIAL], "block", len(blocks.names), trains)


def backtest(panel: DataFrame, cfg: study.StudyConfig = study.StudyConfig()) -> DataFrame:
    """block, n_train, n_scored, r2, rmse and mae of the ridge model, per fold ('0' on) and
    for the test rows ('test'), and the folds' mean and deviation ('cv_mean', 'cv_std').

    Everything that a model learns comes from the rows before the first one it scores:
    repair values, the label's shift, the features' scale. A training row whose label
    lies in a later row is left out; so are incomplete rows, and scored rows whose label
    has no logarithm after the shift.
    """
    order = ["week", "artist_id", *[c for c in P.ROW_ORDER.order if c != "week"]]
    ranked = with_row_position(panel, order)
    blocks = backtest_blocks(ranked.count(), cfg)
    repaired = materialize(repaired_per_block(ranked, blocks).withColumn("series", F.struct("block", "artist_id")))
    keys = ("artist_id", "week", "block", "row_pos", "label_pos")
    wide, features = engineer_features(repaired, PanelSpec(entity="series", order=("row_pos",)), cfg.features, keys)
    label = cfg.features.label
    # Whether a row is complete is stored with it: a filter that names every feature would
    # keep Spark's planner busy in each later step.
    complete = F.forall(F.array(*[F.col(c).cast("double") for c in (*features, label)]), lambda x: x.isNotNull() & ~F.isnan(x))
    rows = materialize(wide.select("block", "row_pos", "label_pos", *features, label, complete.alias("complete"))).where("complete")
    start = blocks.of(blocks.starts)
    rows = rows.withColumn("scored", (F.col("row_pos") >= start).cast("int")).where(
        ((F.col("scored") == 1) & (F.col("row_pos") < blocks.of(blocks.ends))) | (F.col("label_pos") < start)
    )
    least = {r["block"]: r["least"] for r in rows.where("scored = 0").groupBy("block").agg(F.min(label).alias("least")).collect()}
    shifts = tuple(0.0 if (m := least.get(b)) is None or m > 0 else abs(float(m)) + 1 for b in range(len(blocks.names)))
    y = F.log1p(F.col(label).cast("double") + blocks.of(shifts)).alias("y")
    rows = materialize(rows.select((F.col("block") * 2 + F.col("scored")).alias("part"), y, *features)).where("y is not null")
    part = F.col("part")
    factors = block_factors(rows, features, "y", part)
    models = {
        2 * b + 1: factors[2 * b].fits([cfg.ridge_alpha], LEAST_DEVIATION)[0]
        for b in range(len(blocks.names)) if 2 * b in factors
    }
    n_train = {b: factors[2 * b].n if 2 * b in factors else 0 for b in range(len(blocks.names))}
    found = {}
    if models:
        scored = block_predictions(rows, "y", part, {"ridge_regression": models})
        found = {r["block"] // 2: r for r in E.regression_metrics(scored, ["block"]).collect()}
    table = [
        (name, n_train[b], found[b]["n"] if b in found else 0, *[found[b][s] if b in found else None for s in ("r2", "rmse", "mae")])
        for b, name in enumerate(blocks.names)
    ]
    folds = [[v for v in column if v is not None] for column in list(zip(*table[:-1]))[3:]]
    for name, stat in (("cv_mean", np.mean), ("cv_std", np.std)):
        table.append((name, None, None, *[float(stat(v)) if v else None for v in folds]))
    return panel.sparkSession.createDataFrame(
        table, "block string, n_train bigint, n_scored bigint, r2 double, rmse double, mae double"
    )


def leak_free_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth study as it would have run live, on the weekly panel."""
    return backtest(P.weekly_panel(spark, data_dir).panel)


def penalty_scores(blocks: list[Factor], test: Factor, penalties: tuple[float, ...]) -> list[tuple]:
    """Each penalty with the mean and deviation of its errors over the folds (``blocks``
    after the first), its error and R-squared on ``test``, and whether it is chosen."""
    per_fold = [merge(blocks[:k]).fits(penalties) for k in range(1, len(blocks))]
    final = merge(blocks).fits(penalties)
    table = []
    for i, penalty in enumerate(penalties):
        errors = [block.scores(fits[i])["rmse"] for block, fits in zip(blocks[1:], per_fold)]
        held_out = test.scores(final[i])
        table.append((penalty, float(np.mean(errors)), float(np.std(errors)), held_out["rmse"], held_out["r2"]))
    best = min(table, key=lambda row: (row[1], -row[0]))[0]
    return [(*row, row[0] == best) for row in table]


def tune_ridge_penalty(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Validation error of each ridge penalty over the time-ordered folds, the error it has
    on the test rows, and which one the folds choose (of equals, the larger).

    One pass over the rows serves all penalties and folds; test labels never affect the
    choice.
    """
    cfg = replace(study.StudyConfig(), models=("ridge_regression",))
    features, split = study.prepare(study.study_panel(spark, data_dir, cfg), cfg)
    n_train = split.where("split = 'train'").count()
    scaled = [f"{c}_s" for c in features]
    rows = V.fit_standard_scaler(split.where("split = 'train'"), features).transform(split)
    *blocks, test = study.linear_blocks(rows, scaled, n_train, cfg.cv_folds)
    return spark.createDataFrame(
        penalty_scores(blocks, test, penalties),
        "alpha double, cv_rmse_mean double, cv_rmse_std double, test_rmse double, test_r2 double, chosen boolean",
    )
