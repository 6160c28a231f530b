"""DuckDB statements stating what the lag-model jobs return."""

from __future__ import annotations

from panelcast.plans.loading_sql import STREAM_WEEKS_CTE, with_
from panelcast.plans.series_sql import BY_DATE

COMPLETE_CTE = f"""lagged AS (
  SELECT artist_id, week, lag(number_of_streams, 1) OVER ({BY_DATE}) AS lag1,
         lag(number_of_streams, 2) OVER ({BY_DATE}) AS lag2, lag(number_of_streams, 4) OVER ({BY_DATE}) AS lag4,
         number_of_streams AS target FROM stream_weeks),
complete AS (
  SELECT * FROM lagged
  WHERE lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag4 IS NOT NULL AND target IS NOT NULL)"""

LOG_CTE = """logged AS (
  SELECT complete.*, CASE WHEN m > 0 THEN ln(1 + target) ELSE ln(1 + target + abs(m) + 1) END AS target_log
  FROM complete, (SELECT min(target) AS m FROM complete) mm)"""

SPLIT_CTE = """positioned AS (
  SELECT logged.*, row_number() OVER (ORDER BY week, artist_id, target, lag1, lag2, lag4) - 1 AS row_pos,
         count(*) OVER () AS n FROM logged),
split AS (
  SELECT *, CASE WHEN row_pos < CAST(floor(n * 0.8) AS BIGINT) THEN 'train' ELSE 'test' END AS split
  FROM positioned)"""


def _scaled(c: str) -> str:
    m = f"avg({c}) FILTER (WHERE split = 'train') OVER ()"
    s = f"stddev_pop({c}) FILTER (WHERE split = 'train') OVER ()"
    return f"({c} - {m}) / (CASE WHEN {s} = 0 OR {s} IS NULL THEN 1 ELSE {s} END) AS {c}_s"


SCALED_CTE = "scaled AS (SELECT *, " + ", ".join(_scaled(c) for c in ("lag1", "lag2", "lag4")) + " FROM split)"

BASE = (STREAM_WEEKS_CTE, COMPLETE_CTE)
COMPLETE_CASES_SQL = with_(*BASE) + "SELECT artist_id, week, lag1, lag2, lag4, target FROM complete"
WITHIN_THREE_SD_SQL = with_(*BASE) + """
SELECT artist_id, week, lag1, lag2, lag4, target
FROM complete, (SELECT avg(target) AS m, stddev_samp(target) AS s FROM complete) st
WHERE s > 0 AND abs(target - m) / s < 3"""
WINSORIZED_SQL = with_(*BASE) + """
SELECT artist_id, week, target,
       CASE WHEN target IS NULL THEN NULL ELSE greatest(least(CAST(target AS DOUBLE), hi), lo) END AS target_w
FROM complete, (SELECT quantile_cont(target, 0.01) AS lo, quantile_cont(target, 0.99) AS hi FROM complete) q"""
LOG_LABEL_SQL = with_(*BASE, LOG_CTE) + "SELECT artist_id, week, target, target_log FROM logged"
TIME_SPLIT_SQL = with_(*BASE, LOG_CTE, SPLIT_CTE) + "SELECT artist_id, week, target, row_pos, split FROM split"
TRAIN_SCALED_SQL = with_(*BASE, LOG_CTE, SPLIT_CTE, SCALED_CTE) + (
    "SELECT artist_id, week, split, lag1_s, lag2_s, lag4_s FROM scaled")
EXPANDING_FOLDS_SQL = with_(*BASE, LOG_CTE, SPLIT_CTE) + """
, train AS (SELECT row_pos FROM split WHERE split = 'train'),
sizes AS (SELECT count(*) AS n, count(*) // 6 AS s FROM train)
SELECT CAST(f.i AS INTEGER) AS fold, row_pos,
       CASE WHEN row_pos < n - (5 - f.i) * s THEN 'train' ELSE 'validate' END AS role
FROM train, sizes, range(0, 5) AS f(i)
WHERE row_pos < n - (5 - f.i) * s + s"""

_TRAIN = with_(*BASE, LOG_CTE, SPLIT_CTE, SCALED_CTE) + ", tr AS (SELECT * FROM scaled WHERE split = 'train')\n"
TRAIN_CORRELATIONS_SQL = _TRAIN + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, corr({c}, target_log) AS correlation, abs(corr({c}, target_log)) AS abs_correlation, "
    f"CASE WHEN corr({c}, target_log) > 0 THEN 'Positive' ELSE 'Negative' END AS contribution_type FROM tr"
    for c in ("lag1_s", "lag2_s", "lag4_s"))
TRAIN_TRENDS_SQL = _TRAIN + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, regr_slope(target_log, {c}) AS slope, regr_intercept(target_log, {c}) AS intercept, "
    f"min({c}) AS x_min, max({c}) AS x_max FROM tr" for c in ("lag1_s", "lag2_s", "lag4_s"))
