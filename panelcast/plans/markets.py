"""Where an artist should play next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.sources.feeds import MARKET_FEEDS, read_feed


def tour_market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market an artist is heard in, ranked by the mean of three ranks: tickets sold
    per event there, price per ticket there, and the market's share of the artist's plays.

    Markets without such a figure share the last rank. Each feed is summed per key before
    anything is joined, and an artist has no more rows to rank than there are markets.
    """
    tickets = [
        read_feed(spark, data_dir, table).where("dma_id is not null").select(
            "dma_id", "st_num_tickets", "st_event_count", nan_to_null("st_order_value").alias("st_order_value")
        ) for table in MARKET_FEEDS.values() if "ticket" in table
    ]
    market = tickets[0].unionByName(tickets[1]).groupBy("dma_id").agg(
        F.try_divide(F.sum("st_num_tickets"), F.sum("st_event_count")).alias("demand"),
        F.try_divide(F.sum("st_order_value"), F.sum("st_num_tickets")).alias("price"),
    )
    artist = Window.partitionBy("artist_id")
    heard = (
        read_feed(spark, data_dir, "artist_mstreams_dma_week").where("artist_id is not null and dma_id is not null")
        .groupBy("artist_id", "dma_id").agg(F.sum("number_of_streams").alias("plays"))
        .withColumn("fit", F.try_divide("plays", F.sum("plays").over(artist)))
    )
    figures = ("demand", "price", "fit")
    ranks = [F.rank().over(artist.orderBy(F.desc_nulls_last(c))) for c in figures]
    scored = heard.join(market, "dma_id", "left").select(
        "artist_id", "dma_id", *figures, ((ranks[0] + ranks[1] + ranks[2]) / 3).alias("score")
    )
    place = F.row_number().over(artist.orderBy("score", F.desc_nulls_last("fit"), "dma_id"))
    return scored.withColumn("market_rank", place.cast("int"))
