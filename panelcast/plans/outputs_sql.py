"""DuckDB statements stating what the output jobs return."""

from __future__ import annotations

from panelcast.sources.schemas import FEEDS


def _feed_counts(table: str) -> str:
    names = FEEDS[table].fieldNames()
    dcol = next((c for c in ("week_start_date", "start_date") if c in names), None)
    valid = "artist_id IS NOT NULL" + (f" AND {dcol} IS NOT NULL" if dcol else "")
    return (f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, "
            f"COUNT(*) FILTER (WHERE {valid}) AS rows_valid, "
            f"COUNT(*) FILTER (WHERE NOT ({valid})) AS rows_invalid FROM {table}")


FEED_COUNTS_SQL = "\nUNION ALL\n".join(_feed_counts(t) for t in FEEDS)
