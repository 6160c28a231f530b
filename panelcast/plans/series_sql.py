"""DuckDB statements stating what the series jobs return."""

from __future__ import annotations

from panelcast.plans.loading_sql import SOCIAL_WEEKS_CTE, STREAM_WEEKS_CTE, with_

BY_DATE = "PARTITION BY artist_id ORDER BY week_start_date ASC, number_of_streams ASC NULLS FIRST"
BY_WEEK = ("PARTITION BY artist_id ORDER BY week ASC, number_of_streams ASC NULLS FIRST, "
           "max_following ASC NULLS FIRST")
RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def prev(n: int) -> str:
    return f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"


def clip10(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE greatest(least({x}, 10.0), -10.0) END"


def pct(cur: str, before: str) -> str:
    return f"CASE WHEN {before} IS NULL OR {before} = 0 OR {cur} IS NULL THEN NULL ELSE {cur} / {before} - 1 END"


JOINED_CTE = """joined AS (
  SELECT p.artist_id, p.week, p.number_of_streams, s.max_following
  FROM stream_weeks p LEFT JOIN social_weeks s ON p.artist_id = s.artist_id AND p.week = s.week)"""

FILLED_CTE = f"""filled AS (
  SELECT *, last_value(number_of_streams IGNORE NULLS) OVER ({BY_DATE} {RUN}) AS f FROM stream_weeks)"""

GROWTH_CTE = f"""grown AS (
  SELECT *, {pct('f', f'lag(f, 1) OVER ({BY_DATE})')} AS u FROM filled)"""

RUNNING_PLAYS_SQL = with_(STREAM_WEEKS_CTE) + """
SELECT artist_id, week, number_of_streams, cleaned_cumulative_spotify_streams AS cum_streams FROM stream_weeks"""

LAGGED_PLAYS_FOLLOWING_SQL = with_(STREAM_WEEKS_CTE, SOCIAL_WEEKS_CTE, JOINED_CTE) + "SELECT artist_id, week, number_of_streams, max_following, " + ", ".join(
    f"lag({c}, {k}) OVER ({BY_WEEK}) AS {c}_lag{k}"
    for c in ("number_of_streams", "max_following") for k in (1, 2, 4)
) + " FROM joined"


def _trailing(stat: str, n: int) -> str:
    need = max(1, int(n * 0.5))
    return (f"CASE WHEN count(number_of_streams) OVER ({BY_DATE} {prev(n)}) >= {need} "
            f"THEN {stat}(number_of_streams) OVER ({BY_DATE} {prev(n)}) END "
            f"AS number_of_streams_roll{n}_{'mean' if stat == 'avg' else 'std'}")


TRAILING_MEAN_SQL = with_(STREAM_WEEKS_CTE) + (
    f"SELECT artist_id, week, number_of_streams, {_trailing('avg', 4)}, {_trailing('avg', 8)} FROM stream_weeks")
TRAILING_STD_SQL = with_(STREAM_WEEKS_CTE) + (
    f"SELECT artist_id, week, number_of_streams, {_trailing('stddev_samp', 4)}, "
    f"{_trailing('stddev_samp', 8)} FROM stream_weeks")

PLAYS_GROWTH_SQL = with_(STREAM_WEEKS_CTE, FILLED_CTE, GROWTH_CTE) + (
    f"SELECT artist_id, week, number_of_streams, {clip10('u')} AS growth FROM grown")
GROWTH_LABEL_SQL = with_(STREAM_WEEKS_CTE, FILLED_CTE, GROWTH_CTE) + (
    f"SELECT artist_id, week, number_of_streams, {clip10('u')} AS number_of_streams_target FROM grown")

LOG_GROWTH_SQL = with_(STREAM_WEEKS_CTE) + f"""
, lagged AS (SELECT *, lag(number_of_streams, 1) OVER ({BY_DATE}) AS x0 FROM stream_weeks)
SELECT artist_id, week, number_of_streams,
  {clip10("CASE WHEN number_of_streams > -1 AND x0 > -1 THEN ln(1 + number_of_streams) - ln(1 + x0) END")} AS growth
FROM lagged"""

_FILL_BOTH = f"""filled2 AS (
  SELECT *, last_value(number_of_streams IGNORE NULLS) OVER ({BY_WEEK} {RUN}) AS fp,
            last_value(max_following IGNORE NULLS) OVER ({BY_WEEK} {RUN}) AS ff FROM joined)"""
GROWTH_FEATURES_SQL = with_(STREAM_WEEKS_CTE, SOCIAL_WEEKS_CTE, JOINED_CTE, _FILL_BOTH) + "SELECT artist_id, week, " + ", ".join(
    f"{clip10(pct(f, f'lag({f}, {p}) OVER ({BY_WEEK})'))} AS {c}_growth_{p}w"
    for c, f in (("number_of_streams", "fp"), ("max_following", "ff")) for p in (1, 4)
) + " FROM filled2"

ACCELERATION_SQL = with_(STREAM_WEEKS_CTE, FILLED_CTE, GROWTH_CTE) + f"""
, g AS (SELECT *, {clip10('u')} AS g1 FROM grown)
SELECT artist_id, week, number_of_streams, g1 - lag(g1, 1) OVER ({BY_DATE}) AS number_of_streams_acceleration FROM g"""


def _mean(n: int, need: int) -> str:
    return f"CASE WHEN count(u) OVER ({BY_DATE} {prev(n)}) >= {need} THEN avg(u) OVER ({BY_DATE} {prev(n)}) END"


MOMENTUM_SQL = with_(STREAM_WEEKS_CTE, FILLED_CTE, GROWTH_CTE) + (
    f"SELECT artist_id, week, number_of_streams, ({_mean(4, 2)}) - ({_mean(8, 4)}) AS number_of_streams_momentum_8w, "
    f"({_mean(4, 2)}) - ({_mean(12, 6)}) AS number_of_streams_momentum_12w FROM grown")

NEXT_RUNNING_TOTAL_SQL = with_(STREAM_WEEKS_CTE) + f"""
SELECT artist_id, week, cleaned_cumulative_spotify_streams,
       lead(cleaned_cumulative_spotify_streams, 1) OVER ({BY_DATE}) AS number_of_streams_target
FROM stream_weeks"""

NEXT_GROWTH_LABEL_SQL = with_(STREAM_WEEKS_CTE, FILLED_CTE, GROWTH_CTE) + f"""
, g AS (SELECT *, {clip10('u')} AS growth_now FROM grown)
SELECT artist_id, week, lag(number_of_streams, 1) OVER ({BY_DATE}) AS lag1,
       lag(number_of_streams, 2) OVER ({BY_DATE}) AS lag2, lag(number_of_streams, 4) OVER ({BY_DATE}) AS lag4,
       growth_now, lead(growth_now, 1) OVER ({BY_DATE}) AS label_next
FROM g"""
