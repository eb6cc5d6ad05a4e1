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
), legs AS (SELECT DISTINCT target, leg_no, symbol FROM cross_routes)
SELECT l.target, l.leg_no, l.symbol, epoch_ms(trade_time - trade_time % 3600000) AS hour_start,
       CAST(coalesce(sum(qty) FILTER (WHERE buyer_is_maker), 0) AS DOUBLE) AS buyer_maker_qty,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT buyer_is_maker), 0) AS DOUBLE) AS seller_maker_qty,
       count(*) FILTER (WHERE buyer_is_maker) AS buyer_maker_trades,
       count(*) FILTER (WHERE NOT buyer_is_maker) AS seller_maker_trades
FROM counted JOIN legs l USING (symbol) GROUP BY 1, 2, 3, 4
