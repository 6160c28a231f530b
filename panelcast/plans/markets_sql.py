"""DuckDB statement of the market ranking."""

MARKET_RANKING_SQL = """
WITH tickets AS (
  SELECT dma_id, st_num_tickets n, st_event_count e, CASE WHEN isnan(st_order_value) THEN NULL ELSE st_order_value END v
  FROM lsecondaryticket_artist_dma_week WHERE dma_id IS NOT NULL
  UNION ALL
  SELECT dma_id, st_num_tickets, st_event_count, CASE WHEN isnan(st_order_value) THEN NULL ELSE st_order_value END
  FROM tsecondaryticket_artist_dma_week WHERE dma_id IS NOT NULL
), market AS (
  SELECT dma_id, sum(n) / nullif(sum(e), 0) demand, sum(v) / nullif(sum(n), 0) price FROM tickets GROUP BY dma_id
), heard AS (
  SELECT artist_id, dma_id, sum(number_of_streams) plays FROM artist_mstreams_dma_week
  WHERE artist_id IS NOT NULL AND dma_id IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT artist_id, dma_id, plays / nullif(sum(plays) OVER (PARTITION BY artist_id), 0) fit FROM heard
), ranked AS (
  SELECT artist_id, dma_id, demand, price, fit, (
    rank() OVER (PARTITION BY artist_id ORDER BY demand DESC NULLS LAST)
    + rank() OVER (PARTITION BY artist_id ORDER BY price DESC NULLS LAST)
    + rank() OVER (PARTITION BY artist_id ORDER BY fit DESC NULLS LAST)) / 3 score
  FROM shares LEFT JOIN market USING (dma_id)
)
SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY score, fit DESC NULLS LAST, dma_id)::int market_rank FROM ranked
"""
