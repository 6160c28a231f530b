"""Forecasts of plays and ticket demand by least squares, each with its held-out error.

All fits of a job come from one pass over its rows: what differs between them is only
which blocks of rows they train on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import iso_week_key
from panelcast.functions.positions import spread
from panelcast.operators import validation as V
from panelcast.operators import windows as W
from panelcast.operators.leastsquares import Factor, LinearModel, block_factors, merge
from panelcast.plans.loading import load_social_weeks, load_stream_weeks
from panelcast.sources.feeds import read_feed
from panelcast.spec import SERIES

LAGS = (1, 2, 4)


def log_size(x: str | Column) -> Column:
    """ln(1 + x); missing and negative values count as 0."""
    c = F.col(x) if isinstance(x, str) else x
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))


def _weeks(df: DataFrame) -> list[str]:
    """The distinct weeks, in order; there are only as many as the calendar has."""
    return sorted(r["week"] for r in df.select("week").distinct().collect())


def multi_horizon_forecast(
    spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 4, 8),
) -> DataFrame:
    """Log plays of every artist some rows ahead, from this and three earlier rows.

    A row trains if its label was known before the late fifth of the weeks, and tests if
    it lies in them itself, so no training label comes from a late week.
    """
    order = SERIES.window()
    series = load_stream_weeks(spark, data_dir).where("number_of_streams is not null").select(
        "artist_id", "week", "week_start_date", "number_of_streams", log_size("number_of_streams").alias("v")
    )
    features = ["v", *[f"v_lag{k}" for k in LAGS]]
    ahead = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lead("v", h).over(order).alias("label"), F.lead("week", h).over(order).alias("label_week"))
        for i, h in enumerate(horizons)
    ])
    rows = W.add_lags(series, SERIES, ["v"], LAGS).select(
        "artist_id", "week", *features, ahead.alias("ahead"), F.lead("v").over(order).isNull().alias("last")
    ).where(f"v_lag{max(LAGS)} is not null")
    weeks = _weeks(series)
    late = weeks[len(weeks) * 4 // 5] if weeks else ""
    labelled = rows.select("week", *features, F.explode("ahead").alias("a")).where("a.label is not null").select(
        "week", *features, "a.*"
    )
    part = F.when(F.col("label_week") < late, F.col("i") * 2).when(F.col("week") >= late, F.col("i") * 2 + 1)
    factors = block_factors(labelled, features, "label", part)
    latest = rows.where("last")
    forecasts = []
    for i, h in enumerate(horizons):
        if 2 * i in factors:
            model = factors[2 * i].fits()[0]
            held_out = factors[2 * i + 1].scores(model) if 2 * i + 1 in factors else {"rmse": None, "r2": None}
            forecasts.append(F.struct(
                F.lit(h).alias("horizon"), model.predict().alias("y_pred"),
                *[F.lit(held_out[s]).cast("double").alias(f"test_{s}") for s in ("rmse", "r2")],
            ))
    if not forecasts:
        return spark.createDataFrame([], "artist_id bigint, week string, horizon int, y_pred double, test_rmse double, test_r2 double")
    return latest.select("artist_id", "week", F.explode(F.array(*forecasts)).alias("f")).select("artist_id", "week", "f.*")


def weekly_retraining_backtest(spark: SparkSession, data_dir: str, first_weeks: int = 52) -> DataFrame:
    """Error per week of a model refitted every week on all earlier weeks, of one fitted to
    the first year only, and of the last known value.

    Each week is reduced to one small factor; the model of a week merges those before it.
    """
    series = (
        load_stream_weeks(spark, data_dir).where("number_of_streams is not null")
        .groupBy("artist_id", "week").agg(F.max("number_of_streams").alias("plays"))
        .select("artist_id", "week", log_size("plays").alias("v"))
    )
    order = Window.partitionBy("artist_id").orderBy("week")
    features = [f"lag{k}" for k in LAGS]
    rows = series.select("week", "v", *[F.lag("v", k).over(order).alias(f"lag{k}") for k in LAGS]).where(f"lag{max(LAGS)} is not null")
    weeks = _weeks(series)
    place = F.array_position(F.array(*map(F.lit, weeks)), F.col("week")) - 1 if weeks else F.lit(0)
    factors = block_factors(rows, features, "v", place)
    naive = LinearModel(tuple(features), np.array([1.0, 0.0, 0.0]), 0.0)
    frozen, known, table = None, None, []
    for i, week in enumerate(weeks):
        if i == first_weeks and known:
            frozen = known.fits()[0]
        here: Factor | None = factors.get(i)
        if here is None:
            continue
        if i >= first_weeks:
            fitted = known.fits()[0] if known else None
            table.append((week, here.n, *[here.scores(m)["rmse"] if m else None for m in (fitted, frozen, naive)]))
        known = merge([known, here]) if known else here
    return spark.createDataFrame(table, "week string, n_rows bigint, rmse_retrained double, rmse_frozen double, rmse_naive double")


def _week_number(date: str) -> Column:
    """Whole weeks since a Monday, so that calendar weeks can be counted back."""
    return F.floor((F.datediff(F.col(date), F.lit("1970-01-05").cast("date"))) / 7).cast("int")


def demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist, market and week with resale tickets on offer: the log of tickets
    sold, and what is known before: events, plays in that market, and following."""
    keys = ["artist_id", "dma_id", "wk"]
    tickets = [
        read_feed(spark, data_dir, f"{source}secondaryticket_artist_dma_week")
        .where("artist_id is not null and dma_id is not null and start_date is not null")
        .select("artist_id", "dma_id", _week_number("start_date").alias("wk"), iso_week_key("start_date").alias("week"),
                "st_num_tickets", "st_event_count")
        for source in ("l", "t")
    ]
    units = tickets[0].unionByName(tickets[1]).groupBy(*keys).agg(
        F.first("week").alias("week"), F.sum("st_num_tickets").alias("tickets"), F.sum("st_event_count").alias("events")
    )
    streams = read_feed(spark, data_dir, "artist_mstreams_dma_week").where("week_start_date is not null")
    size, pair = streams.count(), ["artist_id", "dma_id"]
    plays = (
        spread(streams.select(*pair, _week_number("week_start_date").alias("wk"), "number_of_streams"), pair, size)
        .join(units.select("artist_id", "dma_id").distinct(), ["artist_id", "dma_id"], "left_semi")
        .groupBy(*keys).agg(F.sum("number_of_streams").alias("plays"))
    )
    market = Window.partitionBy("artist_id", "dma_id").orderBy("wk")
    heard = spread(units.unionByName(plays, allowMissingColumns=True), pair, size).select(
        "*", *[F.sum("plays").over(market.rangeBetween(-last, -first)).alias(f"plays_{last}w") for first, last in ((1, 4), (5, 8))]
    ).where("week is not null")
    # Following has no date but the week's text, which sorts as weeks do.
    social = load_social_weeks(spark, data_dir).where("max_following is not null").groupBy("artist_id", "week").agg(F.max("max_following").alias("following"))
    asked = heard.select("artist_id", "week").distinct()
    before = Window.partitionBy("artist_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    known = asked.join(social, ["artist_id", "week"], "full").select(
        "artist_id", "week", F.last("following", ignorenulls=True).over(before).alias("following")
    )
    return heard.join(known, ["artist_id", "week"], "left").select(
        "artist_id", "dma_id", "week", log_size("tickets").alias("y"),
        *[log_size(c).alias(c) for c in ("events", "plays_4w", "plays_8w", "following")],
    )


def event_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of resale tickets per artist, market and week of the latest fifth of the rows,
    forecast by a fit to the earlier ones."""
    rows = V.temporal_split(demand_rows(spark, data_dir), ["week", "artist_id", "dma_id"])
    features = ["events", "plays_4w", "plays_8w", "following"]
    factors = block_factors(rows, features, "y", F.when(F.col("split") == "train", 0))
    model = factors[0].fits()[0] if factors else LinearModel(tuple(features), np.zeros(4), float("nan"))
    return rows.where("split = 'test'").select("artist_id", "dma_id", "week", F.col("y").alias("y_true"), model.predict().alias("y_pred"))
