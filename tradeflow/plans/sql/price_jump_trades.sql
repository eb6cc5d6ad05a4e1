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
), paired AS (
  SELECT symbol, trade_id, lag(trade_id) OVER w AS prev_trade_id, CAST(price AS DOUBLE) AS price,
         lag(CAST(price AS DOUBLE)) OVER w AS prev_price
  FROM counted WINDOW w AS (PARTITION BY symbol ORDER BY trade_id)
)
SELECT symbol, trade_id, prev_trade_id, price, prev_price, price / prev_price - 1 AS change
FROM paired WHERE prev_trade_id IS NOT NULL AND abs(price / prev_price - 1) > 0.05
