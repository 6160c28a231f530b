"""Declared schemas of the eight weekly artist feeds.

Feeds are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently shifting types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, S, D, F64, TS = LongType(), StringType(), DateType(), DoubleType(), TimestampType()

PLAYS_WEEK = _schema(
    ("artist_id", L), ("artist_name", S), ("platform_id", L), ("platform_name", S),
    ("week_start_date", D), ("week_end_date", D), ("number_of_streams", L),
)
SOCIAL_WEEK = _schema(
    ("artist_id", L), ("artist_name", S), ("platform_id", L), ("platform_name", S),
    ("week_start_date", D), ("week_end_date", D), ("max_following", L),
)
AUDIENCE = _schema(
    ("artist_id", L), ("account_id", L), ("num_followers", L), ("avg_likes", F64),
    ("avg_comments", F64), ("avg_views", F64), ("engagement_rate", F64),
    ("male_amount", F64), ("female_amount", F64), ("ages_13_17", F64), ("ages_18_24", F64),
    ("ages_25_34", F64), ("ages_35_44", F64), ("ages_45_64", F64), ("ages_65_", F64),
    ("follower_white", F64), ("follower_african_american", F64), ("follower_asian", F64),
    ("follower_hispanic", F64), ("follower_lang_en", F64), ("follower_lang_es", F64),
    ("follower_lang_pt", F64), ("follower_lang_de", F64), ("follower_lang_fr", F64),
    ("follower_lang_zh", F64), ("follower_lang_id", F64), ("follower_lang_ru", F64),
    ("notable_users_ratio", F64), ("audience_credibility", F64), ("credibility_class", S),
    ("last_updated", TS), ("created_at", TS),
)
TICKETS_L_WEEK = _schema(
    ("artist_id", L), ("artist_name", S), ("start_date", D), ("end_date", D),
    ("genre_id", L), ("genre", S), ("st_event_count", L), ("st_num_tickets", L),
    ("st_order_value", F64),
)
TICKETS_T_WEEK = _schema(
    ("artist_id", L), ("artist_name", S), ("start_date", D), ("end_date", D),
    ("st_order_value", F64), ("st_num_tickets", L), ("st_event_count", L),
    ("st_avg_price", F64),
)
PLAYS_MARKET_WEEK = _schema(
    ("artist_id", L), ("dma_id", L), ("dma_name", S), ("week_start_date", D),
    ("week_end_date", D), ("number_of_streams", L),
)
TICKETS_MARKET_WEEK = _schema(
    ("artist_id", L), ("dma_id", L), ("dma_name", S), ("start_date", D), ("end_date", D),
    ("st_order_value", F64), ("st_num_tickets", L), ("st_event_count", L),
    ("st_avg_price", F64),
)

# Feed name -> declared schema.
FEEDS: dict[str, StructType] = {
    "artist_mstreams_week": PLAYS_WEEK,
    "artist_social_week": SOCIAL_WEEK,
    "artist_instagram": AUDIENCE,
    "lsecondaryticket_artist_week": TICKETS_L_WEEK,
    "tsecondaryticket_artist_week": TICKETS_T_WEEK,
    "artist_mstreams_dma_week": PLAYS_MARKET_WEEK,
    "lsecondaryticket_artist_dma_week": TICKETS_MARKET_WEEK,
    "tsecondaryticket_artist_dma_week": TICKETS_MARKET_WEEK,
}

# Date column priority used to key a row by ISO week.
DATE_PRIORITY = ("week", "week_start_date", "start_date", "date")


def date_column(schema: StructType) -> str | None:
    """First present column of ``DATE_PRIORITY``, or None."""
    names = set(schema.fieldNames())
    return next((c for c in DATE_PRIORITY if c in names), None)
