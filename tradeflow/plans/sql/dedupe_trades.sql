SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY ingest_time) AS rn FROM trade_ticks
) WHERE rn = 1
