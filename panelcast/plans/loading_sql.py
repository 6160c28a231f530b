"""DuckDB statements stating what the loading and alignment jobs return.

Each constant is a single query over the raw feeds registered as views under
their own names; the tests compare each job's rows with its statement.
"""

from __future__ import annotations

from panelcast.sources.schemas import AUDIENCE


def nn(c: str) -> str:
    """NaN as NULL, in DuckDB."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


WEEK_OF = "strftime({d}, '%G-W%V')"

STREAM_WEEKS_CTE = """stream_weeks AS (
  SELECT artist_id, strftime(week_start_date, '%G-W%V') AS week, week_start_date, number_of_streams,
         CASE WHEN number_of_streams IS NOT NULL THEN CAST(SUM(number_of_streams) OVER (
           PARTITION BY artist_id ORDER BY week_start_date ASC, number_of_streams ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END
           AS cleaned_cumulative_spotify_streams
  FROM artist_mstreams_week
  WHERE artist_id IS NOT NULL AND week_start_date IS NOT NULL AND lower(platform_name) = 'spotify')"""

SOCIAL_WEEKS_CTE = """social_weeks AS (
  SELECT artist_id, strftime(week_start_date, '%G-W%V') AS week, max_following
  FROM artist_social_week
  WHERE artist_id IS NOT NULL AND week_start_date IS NOT NULL AND lower(platform_name) = 'spotify')"""

TICKET_WEEKS_CTE = f"""ticket_stack AS (
  SELECT artist_id, start_date, genre_id, st_event_count, st_num_tickets, st_order_value,
         CAST(NULL AS DOUBLE) AS st_avg_price FROM lsecondaryticket_artist_week
  UNION ALL
  SELECT artist_id, start_date, CAST(NULL AS BIGINT), st_event_count, st_num_tickets, st_order_value,
         st_avg_price FROM tsecondaryticket_artist_week),
ticket_weeks AS (
  SELECT artist_id, strftime(start_date, '%G-W%V') AS week,
         COALESCE(CAST(SUM(genre_id) AS BIGINT), 0) AS genre_id,
         COALESCE(CAST(SUM(st_event_count) AS BIGINT), 0) AS st_event_count,
         COALESCE(CAST(SUM(st_num_tickets) AS BIGINT), 0) AS st_num_tickets,
         COALESCE(SUM({nn('st_order_value')}), 0) AS st_order_value,
         COALESCE(SUM({nn('st_avg_price')}), 0) AS st_avg_price
  FROM ticket_stack WHERE artist_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2)"""


def _market(table: str, date: str, out: str) -> str:
    return (f"{out} AS (SELECT artist_id, strftime({date}, '%G-W%V') AS week, "
            f"COUNT(DISTINCT dma_id) AS {out} FROM {table} "
            f"WHERE artist_id IS NOT NULL AND {date} IS NOT NULL GROUP BY 1, 2)")


MARKET_COUNTS_CTE = ",\n".join([
    _market("artist_mstreams_dma_week", "week_start_date", "dma_count_streams"),
    _market("lsecondaryticket_artist_dma_week", "start_date", "dma_count_tickets_l"),
    _market("tsecondaryticket_artist_dma_week", "start_date", "dma_count_tickets_t"),
    """market_counts AS (
  SELECT artist_id, week, dma_count_streams.dma_count_streams, dma_count_tickets_l.dma_count_tickets_l,
         dma_count_tickets_t.dma_count_tickets_t
  FROM dma_count_streams FULL OUTER JOIN dma_count_tickets_l USING (artist_id, week)
       FULL OUTER JOIN dma_count_tickets_t USING (artist_id, week))""",
])

AUDIENCE_COLUMNS = [
    "engagement_rate", "avg_likes", "avg_comments", "avg_views", "notable_users_ratio",
    "audience_credibility", "ages_13_17", "ages_18_24", "ages_25_34", "ages_35_44", "ages_45_64",
    "ages_65_", "male_amount", "female_amount", "follower_white", "follower_african_american",
    "follower_asian", "follower_hispanic", "follower_lang_en", "follower_lang_es",
    "follower_lang_pt", "follower_lang_de", "follower_lang_fr", "follower_lang_zh",
]

AUDIENCE_STATIC_CTE = "audience_static AS (SELECT artist_id, " + ", ".join(
    f"{nn(c)} AS {c}" for c in AUDIENCE_COLUMNS
) + " FROM artist_instagram WHERE artist_id IS NOT NULL)"

COHORT_CTE = """cohort AS (
  SELECT artist_id, total_streams, n_rows,
         CAST(row_number() OVER (ORDER BY total_streams DESC, artist_id ASC) AS INTEGER) AS rank
  FROM (SELECT artist_id, COALESCE(CAST(SUM(number_of_streams) AS BIGINT), 0) AS total_streams,
               COUNT(*) AS n_rows
        FROM stream_weeks GROUP BY artist_id HAVING COUNT(*) >= 20)
  ORDER BY total_streams DESC, artist_id ASC LIMIT 100)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


STREAM_WEEKS_SQL = with_(STREAM_WEEKS_CTE) + "SELECT * FROM stream_weeks"
SOCIAL_WEEKS_SQL = with_(SOCIAL_WEEKS_CTE) + "SELECT * FROM social_weeks"
TICKET_WEEKS_SQL = with_(TICKET_WEEKS_CTE) + "SELECT * FROM ticket_weeks"
MARKET_COUNTS_SQL = with_(MARKET_COUNTS_CTE) + "SELECT * FROM market_counts"
AUDIENCE_STATIC_SQL = with_(AUDIENCE_STATIC_CTE) + "SELECT * FROM audience_static"
ISO_WEEK_SQL = """SELECT artist_id, start_date, start_date AS week_date,
  strftime(start_date, '%G-W%V') AS week FROM lsecondaryticket_artist_week"""
PLATFORM_ROWS_SQL = "SELECT * FROM artist_mstreams_week WHERE lower(platform_name) = 'spotify'"
AVAILABLE_AUDIENCE_SQL = "SELECT artist_id, " + ", ".join(AUDIENCE_COLUMNS) + " FROM artist_instagram"
TOP_ARTISTS_SQL = with_(STREAM_WEEKS_CTE, COHORT_CTE) + "SELECT * FROM cohort"
COHORT_SOCIAL_SQL = with_(STREAM_WEEKS_CTE, COHORT_CTE) + (
    "SELECT * FROM artist_social_week WHERE artist_id IN (SELECT artist_id FROM cohort)")
PLAYS_WITH_FOLLOWING_SQL = with_(STREAM_WEEKS_CTE, SOCIAL_WEEKS_CTE) + """
SELECT p.artist_id, p.week, p.number_of_streams, s.max_following
FROM stream_weeks p LEFT JOIN social_weeks s ON p.artist_id = s.artist_id AND p.week = s.week"""
PLAYS_WITH_AUDIENCE_SQL = with_(STREAM_WEEKS_CTE, AUDIENCE_STATIC_CTE) + """
SELECT p.artist_id, p.week, p.number_of_streams, a.engagement_rate, a.audience_credibility,
       a.ages_18_24, a.follower_lang_en
FROM stream_weeks p LEFT JOIN audience_static a ON p.artist_id = a.artist_id"""
STACKED_TICKETS_SQL = """
SELECT artist_id, artist_name, start_date, end_date, genre_id, genre, st_event_count, st_num_tickets,
       st_order_value, CAST(NULL AS DOUBLE) AS st_avg_price FROM lsecondaryticket_artist_week
UNION ALL
SELECT artist_id, artist_name, start_date, end_date, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
       st_event_count, st_num_tickets, st_order_value, st_avg_price FROM tsecondaryticket_artist_week"""
SHARED_KEYS_SQL = with_(STREAM_WEEKS_CTE, TICKET_WEEKS_CTE) + """
SELECT (SELECT COUNT(DISTINCT artist_id) FROM stream_weeks) AS plays_artists,
       (SELECT COUNT(DISTINCT artist_id) FROM ticket_weeks) AS ticket_artists,
       (SELECT COUNT(*) FROM (SELECT artist_id FROM stream_weeks INTERSECT SELECT artist_id FROM ticket_weeks)) AS shared_artists,
       (SELECT COUNT(DISTINCT week) FROM stream_weeks) AS plays_weeks,
       (SELECT COUNT(DISTINCT week) FROM ticket_weeks) AS ticket_weeks,
       (SELECT COUNT(*) FROM (SELECT week FROM stream_weeks INTERSECT SELECT week FROM ticket_weeks)) AS shared_weeks"""
MARKET_TICKET_SUMS_SQL = f"""
WITH s AS (
  SELECT artist_id, start_date, dma_id, st_order_value, st_num_tickets, st_event_count, st_avg_price
  FROM lsecondaryticket_artist_dma_week
  UNION ALL
  SELECT artist_id, start_date, dma_id, st_order_value, st_num_tickets, st_event_count, st_avg_price
  FROM tsecondaryticket_artist_dma_week)
SELECT artist_id, strftime(start_date, '%G-W%V') AS week,
       COALESCE(CAST(SUM(dma_id) AS BIGINT), 0) AS dma_id,
       COALESCE(SUM({nn('st_order_value')}), 0) AS st_order_value,
       COALESCE(CAST(SUM(st_num_tickets) AS BIGINT), 0) AS st_num_tickets,
       COALESCE(CAST(SUM(st_event_count) AS BIGINT), 0) AS st_event_count,
       COALESCE(SUM({nn('st_avg_price')}), 0) AS st_avg_price
FROM s WHERE artist_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2"""
FIRST_TICKET_NAME_SQL = """
WITH s AS (
  SELECT artist_id, start_date, artist_name, 0 AS src FROM lsecondaryticket_artist_week
  UNION ALL
  SELECT artist_id, start_date, artist_name, 1 AS src FROM tsecondaryticket_artist_week),
r AS (
  SELECT artist_id, strftime(start_date, '%G-W%V') AS week, artist_name,
         row_number() OVER (PARTITION BY artist_id, strftime(start_date, '%G-W%V')
                            ORDER BY src, start_date, artist_name ASC NULLS LAST) AS rn
  FROM s WHERE artist_id IS NOT NULL AND start_date IS NOT NULL)
SELECT artist_id, week, artist_name FROM r WHERE rn = 1"""
MARKET_PLAYS_DISTINCT_SQL = """
SELECT artist_id, strftime(week_start_date, '%G-W%V') AS week, COUNT(DISTINCT dma_id) AS dma_count_streams
FROM artist_mstreams_dma_week WHERE artist_id IS NOT NULL AND week_start_date IS NOT NULL GROUP BY 1, 2"""
PLAYS_SUMMARY_SQL = with_(STREAM_WEEKS_CTE) + """
SELECT COUNT(*) AS n_rows, COUNT(DISTINCT artist_id) AS n_artists, COUNT(DISTINCT week) AS n_weeks,
       MIN(week) AS first_week, MAX(week) AS last_week FROM stream_weeks"""


def _missing_part(c: str, is_float: bool) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if is_float else f"{c} IS NULL"
    return (f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {cond}) AS missing, "
            f"100.0 * COUNT(*) FILTER (WHERE {cond}) / COUNT(*) AS missing_pct FROM artist_instagram")


AUDIENCE_MISSING_SQL = "\nUNION ALL\n".join(
    _missing_part(f.name, f.dataType.typeName() == "double") for f in AUDIENCE.fields
)


def _profile_part(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
            f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
            f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
            f"CAST(MAX({c}) AS DOUBLE) AS max FROM artist_mstreams_week")


PLAYS_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(c) for c in ("artist_id", "platform_id", "number_of_streams")
)
TICKET_COVERAGE_SQL = with_(STREAM_WEEKS_CTE, TICKET_WEEKS_CTE) + """
SELECT COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE t.artist_id IS NOT NULL) AS covered,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE t.artist_id IS NOT NULL) / COUNT(*) END AS covered_pct
FROM stream_weeks p LEFT JOIN ticket_weeks t ON p.artist_id = t.artist_id AND p.week = t.week"""
ORDERED_SERIES_SQL = with_(STREAM_WEEKS_CTE) + """
SELECT row_number() OVER (ORDER BY artist_id, week, number_of_streams ASC NULLS FIRST) - 1 AS row_pos,
       artist_id, week, number_of_streams FROM stream_weeks"""
