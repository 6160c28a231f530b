"""DuckDB statements stating what the streaming jobs converge to."""

from __future__ import annotations

WEEKLY_TOTALS_SQL = """
SELECT artist_id, strftime(week_start_date, '%G-W%V') AS week,
       CAST(SUM(number_of_streams) AS BIGINT) AS total_streams, COUNT(*) AS n_rows
FROM artist_mstreams_week
WHERE artist_id IS NOT NULL AND week_start_date IS NOT NULL AND lower(platform_name) = 'spotify'
GROUP BY 1, 2"""

MARKET_COUNTS_SQL = """
SELECT artist_id, strftime(week_start_date, '%G-W%V') AS week, COUNT(DISTINCT dma_id) AS dma_count_streams
FROM artist_mstreams_dma_week WHERE artist_id IS NOT NULL AND week_start_date IS NOT NULL GROUP BY 1, 2"""
