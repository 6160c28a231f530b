"""Missing-value repair jobs on weekly plays rows joined to other feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import impute as I
from panelcast.operators import joins
from panelcast.plans.loading import join_period_facts, load_stream_weeks, load_ticket_weeks
from panelcast.plans.series import PLAYS_AND_FOLLOWING
from panelcast.sources import feeds

TICKET_ACTIVITY = ["st_event_count", "st_num_tickets", "st_order_value", "st_avg_price", "genre_id"]


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience attributes on weekly rows: artist mean first, then the filled column's median."""
    plays = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    rows = joins.join_static_attributes(plays, feeds.load_audience_static(spark, data_dir))
    cols = ["ages_18_24", "audience_credibility"]
    filled = I.materialize(I.fill_group_mean(rows.select("artist_id", "week", "number_of_streams", *cols),
                                             "artist_id", cols))
    return I.fill_median(filled, cols)


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket activity on weekly plays rows with NULL replaced by 0."""
    plays = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    rows = joins.join_period_facts(plays, load_ticket_weeks(spark, data_dir))
    return I.fill_zero(rows, TICKET_ACTIVITY).select(
        "artist_id", "week", "number_of_streams", *TICKET_ACTIVITY[:4], "genre_id")


def _forward_filled_following(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = join_period_facts(spark, data_dir)
    filled = I.fill_forward(rows, PLAYS_AND_FOLLOWING, ["max_following"])
    return I.materialize(filled.withColumnRenamed("max_following", "max_following_filled"))


def impute_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly following carried forward within the artist, then the exact median."""
    filled = _forward_filled_following(spark, data_dir)
    return I.fill_median(filled, ["max_following_filled"]).select(
        "artist_id", "week", "number_of_streams", "max_following_filled")


def approx_median_impute(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As the forward fill, but the final fill is a sketch median (rank error n / accuracy)."""
    filled = _forward_filled_following(spark, data_dir)
    return I.fill_median(filled, ["max_following_filled"], approx_accuracy=accuracy).select(
        "artist_id", "week", "number_of_streams", "max_following_filled")
