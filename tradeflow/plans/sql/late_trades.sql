WITH marks AS (
  SELECT symbol, trade_id, trade_time, ingest_time,
         max(trade_time) OVER (ORDER BY ingest_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) - 5000 AS wm
  FROM trade_ticks
)
SELECT symbol, trade_id, epoch_ms(trade_time) AS trade_time, ingest_time, epoch_ms(wm) AS watermark,
       wm - trade_time AS lateness_ms
FROM marks WHERE trade_time < wm
