"""Jobs that load, key, align and summarise the raw weekly feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import iso_week_key
from panelcast.functions.positions import with_row_position
from panelcast.operators import aggregates as agg
from panelcast.operators import joins
from panelcast.operators.filters import filter_platform as keep_platform
from panelcast.operators.filters import select_available as project_available
from panelcast.sources import feeds
from panelcast.sources.feeds import PLATFORM, read_feed
from panelcast.sources.schemas import date_column

TICKET_COLUMNS = ["st_event_count", "st_num_tickets", "st_order_value", "st_avg_price", "genre_id"]


def load_stream_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spotify plays per artist and week with the running total of plays."""
    return feeds.load_stream_weeks(spark, data_dir)


def load_social_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spotify maximum following per artist and week (no rows if the feed is absent)."""
    return feeds.load_social_weeks(spark, data_dir)


def load_ticket_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ticket feeds summed to one row per artist and week."""
    return feeds.load_ticket_weeks(spark, data_dir)


def load_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct markets per artist and week in each of the three market feeds."""
    return feeds.load_market_counts(spark, data_dir)


def load_audience_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audience columns the panel uses, one row per snapshot row."""
    return feeds.load_audience_static(spark, data_dir)


def iso_week_key_job(spark: SparkSession, data_dir: str, table: str = "lsecondaryticket_artist_week") -> DataFrame:
    """Every row of a weekly feed with its date as ``week_date`` and the ISO week key."""
    df = read_feed(spark, data_dir, table)
    dcol = date_column(df.schema)
    if dcol is None:
        raise ValueError(f"{table} has no date column")
    return df.select(
        "artist_id", dcol, F.col(dcol).alias("week_date"), iso_week_key(dcol).alias("week")
    )


def filter_platform(spark: SparkSession, data_dir: str, value: str = PLATFORM) -> DataFrame:
    """Weekly plays rows of one platform, all columns unchanged."""
    return keep_platform(read_feed(spark, data_dir, "artist_mstreams_week"), value)


SELECT_WANTED = feeds.AUDIENCE_FEATURES + ["ages_55_64"]


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wanted audience columns the snapshot table has, in wanted order."""
    return project_available(read_feed(spark, data_dir, "artist_instagram"), SELECT_WANTED)


def cohort(spark: SparkSession, data_dir: str, n: int = 100, min_rows: int = 20) -> DataFrame:
    """Top artists by summed Spotify plays among those with at least ``min_rows`` rows."""
    return agg.top_entities(load_stream_weeks(spark, data_dir), "number_of_streams", n, min_rows)


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort(spark, data_dir)


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social feed rows of cohort artists only, each as often as in the input."""
    social = read_feed(spark, data_dir, "artist_social_week")
    return joins.cohort_semi_join(social, cohort(spark, data_dir))


def join_period_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spotify following left-joined onto Spotify plays by artist and week."""
    plays = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    social = load_social_weeks(spark, data_dir)
    return joins.join_period_facts(plays, social, suffix="_social").select(
        "artist_id", "week", "number_of_streams", "max_following"
    )


def join_static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience attributes attached to each weekly plays row by artist alone."""
    plays = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    static = load_audience_static(spark, data_dir)
    return joins.join_static_attributes(plays, static).select(
        "artist_id", "week", "number_of_streams", "engagement_rate", "audience_credibility",
        "ages_18_24", "follower_lang_en",
    )


def outer_join_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed market counts full-outer-joined: one row per key in any feed."""
    return load_market_counts(spark, data_dir)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weekly ticket feeds stacked by column name."""
    return agg.union_sources([read_feed(spark, data_dir, t) for t in feeds.TICKET_FEEDS])


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists and weeks shared by the plays feed and the merged ticket feed."""
    return agg.key_overlap(load_stream_weeks(spark, data_dir), load_ticket_weeks(spark, data_dir))


MARKET_TICKET_FEEDS = ("lsecondaryticket_artist_dma_week", "tsecondaryticket_artist_dma_week")


def merge_sources_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market ticket feeds summed per artist and week across both sources."""
    stacked = agg.union_sources(
        [read_feed(spark, data_dir, t, nan_as_null=True) for t in MARKET_TICKET_FEEDS]
    )
    keyed = feeds.keyed_by_week(stacked, "start_date")
    return agg.merge_sources_sum(
        keyed, ["artist_id", "week"],
        ["dma_id", "st_order_value", "st_num_tickets", "st_event_count", "st_avg_price"],
    )


def dedupe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist and week of the ticket feeds reduced to text columns."""
    parts = [
        read_feed(spark, data_dir, t).select("artist_id", "start_date", "artist_name")
        .withColumn("__src", F.lit(i))
        for i, t in enumerate(feeds.TICKET_FEEDS)
    ]
    keyed = feeds.keyed_by_week(agg.union_sources(parts), "start_date", keep_date=True)
    first = agg.dedupe_keys(
        keyed, ["artist_id", "week"],
        [F.col("__src").asc(), F.col("start_date").asc(), F.col("artist_name").asc_nulls_last()],
    )
    return first.select("artist_id", "week", "artist_name")


def distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null markets per artist and week of the market plays feed."""
    df = read_feed(spark, data_dir, "artist_mstreams_dma_week").select(
        "artist_id", "dma_id", "week_start_date"
    )
    keyed = feeds.keyed_by_week(df, "week_start_date")
    return agg.distinct_count_per_key(keyed, ["artist_id", "week"], "dma_id", "dma_count_streams")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, artists, weeks, first and last week of the weekly plays series."""
    return agg.dataset_summary(load_stream_weeks(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) and their share per column of the audience table."""
    return agg.missing_profile(read_feed(spark, data_dir, "artist_instagram"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the plays feed's numeric columns."""
    df = read_feed(spark, data_dir, "artist_mstreams_week")
    return agg.numeric_profile(df, ["artist_id", "platform_id", "number_of_streams"])


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many weekly plays rows receive a ticket value from the merged ticket feed."""
    plays = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    joined = joins.join_period_facts(plays, load_ticket_weeks(spark, data_dir))
    return agg.join_coverage(joined, TICKET_COLUMNS)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays series in (artist, week, plays) order with a global position."""
    rows = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    return with_row_position(rows, ["artist_id", "week", "number_of_streams"]).select(
        "row_pos", "artist_id", "week", "number_of_streams"
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` weekly plays rows (all rows when fewer)."""
    rows = load_stream_weeks(spark, data_dir).select("artist_id", "week", "number_of_streams")
    return agg.sample_rows(rows, n, seed)
