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
), owners AS (
  SELECT order_id, min(account_id) AS account_id FROM order_accounts WHERE account_id IS NOT NULL GROUP BY order_id
), fills AS (
  SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(trade_time)) AS interval_start, account_id, base_asset, quote_asset,
         count(*) AS trades, CAST(sum(qty) AS DOUBLE) AS bought, CAST(sum(CAST(price AS DECIMAL(30,8)) * qty) AS DOUBLE) AS paid
  FROM counted JOIN owners ON order_id = buyer_order_id
  JOIN (SELECT DISTINCT symbol, base_asset, quote_asset FROM symbols) USING (symbol)
  WHERE buyer_is_maker GROUP BY ALL
)
SELECT a.interval_start, a.account_id, a.quote_asset, a.base_asset AS via_asset, b.base_asset AS target_asset,
       a.trades AS first_trades, b.trades AS second_trades, a.bought AS via_bought, b.paid AS via_paid, least(a.bought, b.paid) AS carried
FROM fills a JOIN fills b ON a.interval_start = b.interval_start AND a.account_id = b.account_id AND a.base_asset = b.quote_asset
