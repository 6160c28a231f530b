"""Readers for the weekly artist feeds and the loaders that key them by ISO week.

Every feed is read with its declared schema. Loaders drop rows whose artist or
date is NULL (they cannot be keyed), add the ISO week key and, where the
panel needs one row per key, aggregate before any join.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from panelcast.functions.columns import iso_week_key, nan_to_null
from panelcast.operators.aggregates import distinct_count_per_key, merge_sources_sum, union_sources
from panelcast.operators.filters import filter_platform, numeric_columns, select_available
from panelcast.operators.joins import outer_join_all
from panelcast.operators.windows import running_total
from panelcast.sources.schemas import FEEDS, date_column
from panelcast.spec import SERIES

PLATFORM = "spotify"
RUNNING_TOTAL = "cleaned_cumulative_spotify_streams"

# Audience columns the panel keeps, in panel order (absent ones are skipped).
AUDIENCE_FEATURES = [
    "artist_id", "engagement_rate", "avg_likes", "avg_comments", "avg_views",
    "notable_users_ratio", "audience_credibility",
    "ages_13_17", "ages_18_24", "ages_25_34", "ages_35_44", "ages_45_64", "ages_65_",
    "male_amount", "female_amount",
    "follower_white", "follower_african_american", "follower_asian", "follower_hispanic",
    "follower_lang_en", "follower_lang_es", "follower_lang_pt",
    "follower_lang_de", "follower_lang_fr", "follower_lang_zh",
]

TICKET_FEEDS = ("lsecondaryticket_artist_week", "tsecondaryticket_artist_week")
MARKET_FEEDS = {
    "dma_count_streams": "artist_mstreams_dma_week",
    "dma_count_tickets_l": "lsecondaryticket_artist_dma_week",
    "dma_count_tickets_t": "tsecondaryticket_artist_dma_week",
}


def feed_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Float NaN read as NULL, as the feeds' producers mean it."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.select(*[nan_to_null(c).alias(c) if c in floats else F.col(c) for c in df.columns])


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or str(err))


def read_feed(
    spark: SparkSession, data_dir: str, table: str, *, required: bool = True,
    fmt: str | None = None, nan_as_null: bool = False,
) -> DataFrame | None:
    """Read one feed with its declared schema; None if absent and not required.

    ``fmt`` is ``parquet`` or ``csv`` (headed text); by default the feed is
    looked up as ``<table>.parquet``, then ``<table>.csv``.
    """
    declared = {f.name: f for f in FEEDS[table]}
    df = None
    for f in ([fmt] if fmt else ["parquet", "csv"]):
        reader = spark.read.option("header", True)
        path = feed_path(data_dir, table, f)
        try:
            # Declared types hold for the columns that the file has; none are made up.
            there = getattr(reader, f)(path).columns
            known = StructType([declared.get(c, StructField(c, StringType())) for c in there if c in declared or f == "csv"])
            df = getattr(reader.schema(known), f)(path).select(*[c for c in declared if c in there])
            break
        except AnalysisException as err:
            if not _missing(err):
                raise
    if df is None:
        if required:
            raise FileNotFoundError(f"feed {table!r} not found in {data_dir}")
        return None
    return nans_to_nulls(df) if nan_as_null else df


def keyed_by_week(df: DataFrame, date_col: str | None = None, keep_date: bool = False) -> DataFrame:
    """Drop rows with NULL artist or date and add ``week`` from the date column."""
    date_col = date_col or date_column(df.schema)
    if date_col is None:
        raise ValueError("no date column (week, week_start_date, start_date or date) found")
    out = df.where(F.col("artist_id").isNotNull() & F.col(date_col).isNotNull())
    cols = [c for c in out.columns if keep_date or c != date_col]
    return out.select(*[F.col(c) for c in cols], iso_week_key(date_col).alias("week"))


# --- Operators over already-read feeds -------------------------------------------------

def stream_weeks(plays: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Weekly plays of one platform with the week key and the artist's running total."""
    rows = filter_platform(plays, platform).where(
        F.col("artist_id").isNotNull() & F.col("week_start_date").isNotNull()
    )
    rows = rows.select(
        "artist_id", iso_week_key("week_start_date").alias("week"), "week_start_date",
        "number_of_streams",
    )
    return rows.select("*", running_total("number_of_streams", SERIES).alias(RUNNING_TOTAL))


def social_weeks(social: DataFrame | None, platform: str = PLATFORM) -> DataFrame | None:
    """Weekly maximum following of one platform, keyed by artist and week."""
    if social is None:
        return None
    rows = filter_platform(social, platform).where(
        F.col("artist_id").isNotNull() & F.col("week_start_date").isNotNull()
    )
    return rows.select("artist_id", iso_week_key("week_start_date").alias("week"), "max_following")


def ticket_weeks(feeds: list[DataFrame]) -> DataFrame | None:
    """Ticket feeds merged to one row per (artist, week) by summing numeric columns.

    A single feed passes through unsummed. NaN counts as missing.
    """
    feeds = [nans_to_nulls(f) for f in feeds if f is not None]
    if not feeds:
        return None
    stacked = keyed_by_week(union_sources(feeds), "start_date")
    nums = numeric_columns(stacked, exclude=["artist_id"])
    if len(feeds) == 1:
        return stacked.select("artist_id", "week", *nums)
    return merge_sources_sum(stacked, ["artist_id", "week"], nums)


def market_counts(feeds: dict[str, DataFrame | None]) -> DataFrame | None:
    """Distinct markets per (artist, week), one column per feed, outer-joined.

    Each feed is reduced on its own (one shuffle on the key each); a feed
    without the key leaves its count NULL.
    """
    parts, size = [], 0
    for out, df in feeds.items():
        if df is None:
            continue
        dcol = "week_start_date" if "week_start_date" in df.columns else "start_date"
        keyed = keyed_by_week(df.select("artist_id", "dma_id", dcol), dcol)
        rows = keyed.count()
        size += rows
        parts.append(distinct_count_per_key(keyed, ["artist_id", "week"], "dma_id", out, size=rows))
    if not parts:
        return None
    joined = outer_join_all(parts, ["artist_id", "week"], size)
    return joined.select("artist_id", "week", *[
        F.col(c) if c in joined.columns else F.lit(None).cast("bigint").alias(c) for c in feeds
    ])


def audience_static(audience: DataFrame | None, wanted: list[str] = AUDIENCE_FEATURES) -> DataFrame | None:
    """The engagement and demographic columns the panel uses, NaN as NULL."""
    if audience is None:
        return None
    rows = select_available(audience.where(F.col("artist_id").isNotNull()), wanted)
    return nans_to_nulls(rows)


# --- Loaders that read a folder of feeds -----------------------------------------------

def load_stream_weeks(spark: SparkSession, data_dir: str, platform: str = PLATFORM) -> DataFrame:
    return stream_weeks(read_feed(spark, data_dir, "artist_mstreams_week"), platform)


def load_social_weeks(spark: SparkSession, data_dir: str, platform: str = PLATFORM) -> DataFrame:
    df = social_weeks(read_feed(spark, data_dir, "artist_social_week", required=False), platform)
    if df is None:
        return spark.createDataFrame([], "artist_id bigint, week string, max_following bigint")
    return df


def absent_feed(spark: SparkSession, table: str) -> DataFrame:
    """An optional feed that was not delivered, as a typed table without rows."""
    return spark.createDataFrame([], FEEDS[table])


def load_ticket_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    found = [read_feed(spark, data_dir, t, required=False) for t in TICKET_FEEDS]
    if all(f is None for f in found):
        found = [absent_feed(spark, t) for t in TICKET_FEEDS]
    return ticket_weeks(found)


def load_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    found = {out: read_feed(spark, data_dir, t, required=False) for out, t in MARKET_FEEDS.items()}
    if all(f is None for f in found.values()):
        found = {out: absent_feed(spark, t) for out, t in MARKET_FEEDS.items()}
    return market_counts(found)


def load_audience_static(spark: SparkSession, data_dir: str) -> DataFrame:
    found = read_feed(spark, data_dir, "artist_instagram", required=False)
    return audience_static(absent_feed(spark, "artist_instagram") if found is None else found)
