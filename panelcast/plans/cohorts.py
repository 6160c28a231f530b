"""Artists in cohorts of like popularity and momentum."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.clusters import fit_clusters, nearest
from panelcast.operators.impute import materialize
from panelcast.plans.forecasts import log_size
from panelcast.plans.loading import load_stream_weeks


def popularity_and_momentum(spark: SparkSession, data_dir: str, weeks: int = 13) -> DataFrame:
    """Per artist the log of mean plays over the latest ``weeks`` weeks with plays, and its
    change from up to as many weeks before; artists without such earlier weeks drop."""
    plays = (
        load_stream_weeks(spark, data_dir).where("number_of_streams is not null")
        .groupBy("artist_id", "week").agg(F.max("number_of_streams").alias("plays"))
    )
    back = F.row_number().over(Window.partitionBy("artist_id").orderBy(F.desc("week")))
    recent = plays.withColumn("back", back).where(F.col("back") <= 2 * weeks).groupBy("artist_id").agg(
        F.avg(F.when(F.col("back") <= weeks, F.col("plays"))).alias("now"),
        F.avg(F.when(F.col("back") > weeks, F.col("plays"))).alias("before"),
    )
    return recent.where("before is not null").select(
        "artist_id", log_size("now").alias("popularity"), (log_size("now") - log_size("before")).alias("momentum")
    )


def artist_cohorts(spark: SparkSession, data_dir: str, cohorts: int = 4) -> DataFrame:
    """Every artist with its cohort, numbered from 1 by rising mean popularity."""
    artists = popularity_and_momentum(spark, data_dir)
    s = artists.agg(*[f(c) for c in ("popularity", "momentum") for f in (F.avg, F.stddev_pop)]).first()
    x, y = ((F.col(c) - F.lit(s[i] or 0.0)) / F.lit(s[i + 1] or 1.0) for c, i in (("popularity", 0), ("momentum", 2)))
    points = materialize(artists.select("*", x.alias("x"), y.alias("y")))
    centres = fit_clusters(points, "x", "y", cohorts)
    centres = centres[np.argsort(centres[:, 0], kind="stable")]
    cohort = nearest("x", "y", centres) + 1 if len(centres) else F.lit(None)
    return points.select("artist_id", "popularity", "momentum", cohort.cast("int").alias("cohort"))
