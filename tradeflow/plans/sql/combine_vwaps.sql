WITH typed AS (
  SELECT symbol, trade_id, trade_time, buyer_is_maker, buyer_order_id, seller_order_id, ingest_time,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(price) AS DECIMAL(18,8)) END AS price,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(qty) AS DECIMAL(18,8)) END AS qty
  FROM trade_ticks
), counted AS (
  SELECT symbol, trade_id, min(trade_time) AS trade_time, min(price) AS price, min(qty) AS qty,
         bool_and(buyer_is_maker) AS buyer_is_maker, min(buyer_order_id) AS buyer_order_id,
         min(seller_order_id) AS seller_order_id, min(ingest_time) AS ingest_time
  FROM typed WHERE price > 0 AND qty >= 0 GROUP BY symbol, trade_id
), legs AS (SELECT DISTINCT target, leg_no, symbol FROM cross_routes),
totals AS (SELECT target, count(*) AS legs_total FROM legs GROUP BY target),
iv AS (
  SELECT (trade_time - trade_time % 10000) AS ws, symbol,
         CAST(sum(CAST(price AS DECIMAL(30,8)) * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap
  FROM counted GROUP BY 1, 2
),
per AS (
  SELECT l.target, iv.ws, count(iv.vwap) AS present, product(iv.vwap) AS prod, sum(iv.vwap) AS total
  FROM iv JOIN legs l USING (symbol) GROUP BY 1, 2
)
SELECT target, epoch_ms(ws) AS window_start, CAST(present AS INTEGER) AS n_values,
       prod AS product, 1 + total AS seeded_sum
FROM per WHERE present > 0
