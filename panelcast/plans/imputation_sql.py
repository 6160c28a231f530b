"""DuckDB statements stating what the imputation jobs return."""

from __future__ import annotations

from panelcast.plans.loading_sql import (
    AUDIENCE_STATIC_CTE,
    SOCIAL_WEEKS_CTE,
    STREAM_WEEKS_CTE,
    TICKET_WEEKS_CTE,
    with_,
)
from panelcast.plans.series_sql import BY_WEEK, JOINED_CTE, RUN

ARTIST_MEAN_THEN_MEDIAN_SQL = with_(STREAM_WEEKS_CTE, AUDIENCE_STATIC_CTE) + """
, j AS (SELECT p.artist_id, p.week, p.number_of_streams, a.ages_18_24, a.audience_credibility
        FROM stream_weeks p LEFT JOIN audience_static a ON p.artist_id = a.artist_id),
g AS (SELECT artist_id, week, number_of_streams,
             COALESCE(ages_18_24, avg(ages_18_24) OVER (PARTITION BY artist_id)) AS ages_18_24,
             COALESCE(audience_credibility, avg(audience_credibility) OVER (PARTITION BY artist_id)) AS audience_credibility
      FROM j)
SELECT artist_id, week, number_of_streams,
       COALESCE(ages_18_24, quantile_cont(ages_18_24, 0.5) OVER ()) AS ages_18_24,
       COALESCE(audience_credibility, quantile_cont(audience_credibility, 0.5) OVER ()) AS audience_credibility
FROM g"""

ZERO_FILLED_TICKETS_SQL = with_(STREAM_WEEKS_CTE, TICKET_WEEKS_CTE) + """
SELECT p.artist_id, p.week, p.number_of_streams,
       COALESCE(t.st_event_count, 0) AS st_event_count, COALESCE(t.st_num_tickets, 0) AS st_num_tickets,
       COALESCE(t.st_order_value, 0) AS st_order_value, COALESCE(t.st_avg_price, 0) AS st_avg_price,
       COALESCE(t.genre_id, 0) AS genre_id
FROM stream_weeks p LEFT JOIN ticket_weeks t ON p.artist_id = t.artist_id AND p.week = t.week"""

FORWARD_FILLED_FOLLOWING_SQL = with_(STREAM_WEEKS_CTE, SOCIAL_WEEKS_CTE, JOINED_CTE) + f"""
, f AS (SELECT artist_id, week, number_of_streams,
               CAST(COALESCE(max_following, last_value(max_following IGNORE NULLS) OVER ({BY_WEEK} {RUN})) AS DOUBLE)
               AS max_following_filled FROM joined)
SELECT artist_id, week, number_of_streams,
       COALESCE(max_following_filled, quantile_cont(max_following_filled, 0.5) OVER ()) AS max_following_filled
FROM f"""
