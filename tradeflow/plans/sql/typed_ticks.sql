WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(price) AS DECIMAL(18,8)) END AS p,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(qty) AS DECIMAL(18,8)) END AS q
  FROM trade_ticks
)
SELECT symbol, trade_id, epoch_ms(event_time) AS event_time, epoch_ms(trade_time) AS trade_time,
       p AS price, q AS qty, CAST(CAST(p AS DECIMAL(30,8)) * q AS DECIMAL(38,16)) AS notional,
       buyer_order_id, seller_order_id, buyer_is_maker, ingest_time
FROM typed
