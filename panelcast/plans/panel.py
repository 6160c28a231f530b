"""The aligned weekly artist panel and its repaired form.

Base rows are the cohort's Spotify plays weeks. Every source is cut down to
the cohort (a broadcast semi join of at most ``n_artists`` ids) right after its
scan, then reduced to one row per key where the panel needs it, then left
joined in a fixed order: following, tickets, market counts, audience.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import aggregates as agg
from panelcast.operators import joins
from panelcast.operators.impute import materialize, smart_impute
from panelcast.session import run_dir
from panelcast.sources import feeds
from panelcast.sources.feeds import read_feed
from panelcast.spec import PanelSpec

PANEL_COLUMNS = [
    "artist_id", "week", "number_of_streams", "cleaned_cumulative_spotify_streams",
    "max_following", "genre_id", "st_event_count", "st_num_tickets", "st_order_value",
    "st_avg_price", "dma_count_streams", "dma_count_tickets_l", "dma_count_tickets_t",
] + feeds.AUDIENCE_FEATURES[1:]

# Repair map: demographic columns take the artist mean, activity columns 0,
# social columns a forward fill; the first and last then take the column median.
DEMOGRAPHIC = [
    "ages_13_17", "ages_18_24", "ages_25_34", "ages_35_44", "ages_45_64", "ages_65_",
    "male_amount", "female_amount", "follower_white", "follower_african_american",
    "follower_asian", "follower_hispanic", "follower_lang_en", "follower_lang_es",
    "follower_lang_pt", "follower_lang_de", "follower_lang_fr", "follower_lang_zh",
    "notable_users_ratio", "audience_credibility",
]
ACTIVITY = [
    "st_event_count", "st_num_tickets", "st_order_value", "st_avg_price",
    "dma_count_streams", "dma_count_tickets_l", "dma_count_tickets_t", "genre_id",
]
SOCIAL = ["max_following", "engagement_rate", "avg_likes", "avg_comments", "avg_views"]

# Order for repair: week, then plays (NULLs first), then the social columns that
# forward fill reads, so that repeated weeks fill the same way every run.
PANEL_ORDER = PanelSpec(order=("week", "number_of_streams", *SOCIAL))
# Order for features: all other columns break the ties left, so that lags and labels
# are the same in every run. Rows that still tie are equal.
ROW_ORDER = PanelSpec(order=(
    *PANEL_ORDER.order, *[c for c in PANEL_COLUMNS if c not in ("artist_id", *PANEL_ORDER.order)],
))


@dataclass
class Panel:
    panel: DataFrame
    cohort: DataFrame


def weekly_panel(
    spark: SparkSession, data_dir: str, n_artists: int = 100, min_weeks: int = 20,
) -> Panel:
    """The joined panel (lazy) and its cohort."""
    base = feeds.load_stream_weeks(spark, data_dir).drop("week_start_date")
    cohort = agg.top_entities(base, "number_of_streams", n_artists, min_weeks)
    # The cohort holds at most n_artists ids: they are gathered once and every
    # feed is cut by an IN filter that Spark pushes into the Parquet scan.
    top = cohort.collect()
    ids = [r["artist_id"] for r in top]
    cohort = spark.createDataFrame(
        [(r["artist_id"], r["total_streams"], r["n_rows"], r["rank"]) for r in top],
        "artist_id bigint, total_streams bigint, n_rows bigint, rank int",
    )

    def cut(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.where(F.col("artist_id").isin(ids))

    panel = cut(base)
    social = cut(feeds.social_weeks(read_feed(spark, data_dir, "artist_social_week", required=False)))
    tickets = feeds.ticket_weeks(
        [cut(read_feed(spark, data_dir, t, required=False)) for t in feeds.TICKET_FEEDS]
    )
    markets = feeds.market_counts(
        {o: cut(read_feed(spark, data_dir, t, required=False)) for o, t in feeds.MARKET_FEEDS.items()}
    )
    audience = cut(feeds.audience_static(read_feed(spark, data_dir, "artist_instagram", required=False)))
    for right in (social, tickets, markets):
        if right is not None:
            panel = joins.join_period_facts(panel, right)
    if audience is not None and len(audience.columns) > 1:
        # Snapshots of cohort artists only; AQE broadcasts it when its measured size allows.
        panel = joins.join_static_attributes(panel, audience)
    return Panel(_with_panel_columns(panel), cohort)


def _with_panel_columns(df: DataFrame) -> DataFrame:
    """Panel columns in order; an absent source leaves typed NULL columns."""
    types = {
        "max_following": "bigint", "genre_id": "bigint", "st_event_count": "bigint",
        "st_num_tickets": "bigint", "st_order_value": "double", "st_avg_price": "double",
        "dma_count_streams": "bigint", "dma_count_tickets_l": "bigint", "dma_count_tickets_t": "bigint",
    }
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(types.get(c, "double")).alias(c)
        for c in PANEL_COLUMNS
    ])


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel ordered by artist and week and read it back."""
    panel.orderBy("artist_id", "week").write.mode("errorifexists").parquet(path)
    return panel.sparkSession.read.parquet(path)


def build_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel of the top 100 artists, written as a table; the cohort
    is written beside it."""
    out = run_dir(spark, "weekly_panel")
    p = weekly_panel(spark, data_dir)
    p.cohort.write.parquet(f"{out}/cohort")
    return write_panel(p.panel, f"{out}/panel")


def imputed_panel(spark: SparkSession, data_dir: str, approx_accuracy: int | None = None):
    """The panel, its repair by the project's map, and missing cells before and after."""
    p = weekly_panel(spark, data_dir)
    p = Panel(materialize(p.panel), p.cohort)
    repaired, before, after = smart_impute(
        p.panel, PANEL_ORDER, DEMOGRAPHIC, ACTIVITY, SOCIAL, approx_accuracy
    )
    return p, repaired, before, after


def build_imputed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired panel, written as a table; missing counts per column before
    and after repair are written beside it."""
    out = run_dir(spark, "imputed_panel")
    p, repaired, _, _ = imputed_panel(spark, data_dir)
    agg.missing_profile(p.panel).write.parquet(f"{out}/missing_before")
    agg.missing_profile(repaired).write.parquet(f"{out}/missing_after")
    return write_panel(repaired, f"{out}/panel")


def smart_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired panel with the missing-cell totals before and after on every row."""
    _, repaired, before, after = imputed_panel(spark, data_dir)
    return repaired.select(
        "*", F.lit(before).cast("bigint").alias("missing_before"),
        F.lit(after).cast("bigint").alias("missing_after"),
    )


def panel_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per panel column plus a '_total' row over all cells."""
    return agg.missing_profile(weekly_panel(spark, data_dir).panel, total_row="_total")

