WITH typed AS (
  SELECT symbol, trade_id, trade_time, ingest_time,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(price) AS DECIMAL(18,8)) END AS price,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(qty) AS DECIMAL(18,8)) END AS qty
  FROM trade_ticks
), counted AS (
  SELECT symbol, trade_id, min(trade_time) AS t, min(price) AS price, min(qty) AS qty, epoch_us(min(ingest_time)) AS arrival
  FROM typed WHERE price > 0 AND qty >= 0 GROUP BY symbol, trade_id
), placed AS (
  SELECT symbol, t - t % 10000 AS w, CAST(price AS DECIMAL(30,8)) * qty AS notional, qty,
         arrival > (t - t % 10000 + 15000) * 1000 AS late
  FROM counted WHERE t IS NOT NULL
), vwaps AS (
  SELECT symbol, w, count(*) AS trades, count(*) FILTER (late) AS late_trades,
         CAST(sum(notional) FILTER (NOT late) AS DOUBLE) / nullif(CAST(sum(qty) FILTER (NOT late) AS DOUBLE), 0) AS first_vwap,
         CAST(sum(notional) AS DOUBLE) / nullif(CAST(sum(qty) AS DOUBLE), 0) AS final_vwap
  FROM placed GROUP BY symbol, w
)
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end, symbol,
       trades, late_trades, first_vwap, final_vwap, final_vwap / first_vwap AS ratio
FROM vwaps WHERE late_trades > 0
