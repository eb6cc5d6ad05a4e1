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
), placed AS (
  SELECT *, trade_time - trade_time % 5000 AS s0 FROM counted
), windows AS (
  SELECT s0 - 5000 * k AS ws, symbol, sum(CAST(price AS DECIMAL(30,8)) * qty) AS sn, sum(qty) AS sq
  FROM placed, range(0, 2) AS r(k) GROUP BY 1, 2
)
SELECT symbol, count(*) AS windows, CAST(sum(sn) AS DOUBLE) AS window_sum_notional,
       CAST(sum(sq) AS DOUBLE) AS window_sum_qty,
       CAST(sum(sn) AS DOUBLE) / NULLIF(CAST(sum(sq) AS DOUBLE), 0) AS vwap
FROM windows GROUP BY symbol
