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
)
SELECT symbol, count(*) AS trades, CAST(sum(CAST(price AS DECIMAL(30,8)) * qty) AS DOUBLE) AS sum_notional, CAST(sum(qty) AS DOUBLE) AS sum_qty,
       CAST(sum(CAST(price AS DECIMAL(30,8)) * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap,
       epoch_ms(min(trade_time)) AS first_trade_time, epoch_ms(max(trade_time)) AS last_trade_time
FROM counted GROUP BY symbol
