"""DuckDB statements stating what the panel jobs return."""

from __future__ import annotations

from panelcast.plans.loading_sql import (
    AUDIENCE_COLUMNS,
    AUDIENCE_STATIC_CTE,
    COHORT_CTE,
    MARKET_COUNTS_CTE,
    SOCIAL_WEEKS_CTE,
    STREAM_WEEKS_CTE,
    TICKET_WEEKS_CTE,
    with_,
)
from panelcast.plans.panel import ACTIVITY, DEMOGRAPHIC, PANEL_COLUMNS, SOCIAL

PANEL_CTE = """base AS (
  SELECT artist_id, week, number_of_streams, cleaned_cumulative_spotify_streams FROM stream_weeks
  WHERE artist_id IN (SELECT artist_id FROM cohort)),
panel AS (
  SELECT b.artist_id, b.week, b.number_of_streams, b.cleaned_cumulative_spotify_streams, s.max_following,
         t.genre_id, t.st_event_count, t.st_num_tickets, t.st_order_value, t.st_avg_price,
         m.dma_count_streams, m.dma_count_tickets_l, m.dma_count_tickets_t, """ + ", ".join(
    f"a.{c}" for c in AUDIENCE_COLUMNS) + """
  FROM base b
  LEFT JOIN social_weeks s ON b.artist_id = s.artist_id AND b.week = s.week
  LEFT JOIN ticket_weeks t ON b.artist_id = t.artist_id AND b.week = t.week
  LEFT JOIN market_counts m ON b.artist_id = m.artist_id AND b.week = m.week
  LEFT JOIN audience_static a ON b.artist_id = a.artist_id)"""

ALL_PANEL_CTES = (STREAM_WEEKS_CTE, SOCIAL_WEEKS_CTE, TICKET_WEEKS_CTE, MARKET_COUNTS_CTE,
                  AUDIENCE_STATIC_CTE, COHORT_CTE, PANEL_CTE)

WEEKLY_PANEL_SQL = with_(*ALL_PANEL_CTES) + "SELECT * FROM panel"

FFILL_ORDER = ("PARTITION BY artist_id ORDER BY week ASC, " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in ("number_of_streams", *SOCIAL)) +
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

REPAIR_CTE = ("filled AS (SELECT panel.* REPLACE (" + ", ".join(
    [f"COALESCE(CAST({c} AS DOUBLE), avg({c}) OVER (PARTITION BY artist_id)) AS {c}" for c in DEMOGRAPHIC]
    + [f"COALESCE({c}, 0) AS {c}" for c in ACTIVITY]
    + [f"CAST(COALESCE({c}, last_value({c} IGNORE NULLS) OVER ({FFILL_ORDER})) AS DOUBLE) AS {c}" for c in SOCIAL]
) + ") FROM panel),\nrepaired AS (SELECT filled.* REPLACE (" + ", ".join(
    f"COALESCE({c}, quantile_cont({c}, 0.5) OVER ()) AS {c}" for c in DEMOGRAPHIC + SOCIAL
) + ") FROM filled)")

IMPUTED_PANEL_SQL = with_(*ALL_PANEL_CTES, REPAIR_CTE) + "SELECT * FROM repaired"


def _missing_cells(table: str) -> str:
    return "(SELECT " + " + ".join(
        f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in DEMOGRAPHIC + ACTIVITY + SOCIAL
    ) + f" FROM {table})"


SMART_IMPUTE_SQL = with_(*ALL_PANEL_CTES, REPAIR_CTE) + (
    f"SELECT repaired.*, {_missing_cells('panel')} AS missing_before, "
    f"{_missing_cells('repaired')} AS missing_after FROM repaired")

PANEL_MISSING_SQL = with_(*ALL_PANEL_CTES) + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS missing, "
     f"CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) END "
     f"AS missing_pct FROM panel" for c in PANEL_COLUMNS]
    + ["SELECT '_total' AS column_name, CAST(" + " + ".join(
        f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in PANEL_COLUMNS) + " AS BIGINT) AS missing, "
       "CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * (" + " + ".join(
        f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in PANEL_COLUMNS) +
       f") / (COUNT(*) * {len(PANEL_COLUMNS)}) END AS missing_pct FROM panel"]
)
