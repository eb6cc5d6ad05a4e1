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
), iv AS (
  SELECT trade_time - trade_time % 60000 AS ws, symbol,
         CAST(sum(CAST(price AS DECIMAL(30,8)) * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap
  FROM counted GROUP BY 1, 2
), tri AS (
  SELECT xq.base_asset AS asset, xq.quote_asset AS via, xq.symbol AS xq, qs.symbol AS qs, xs.symbol AS xs
  FROM symbols xq
  JOIN symbols qs ON qs.base_asset = xq.quote_asset AND qs.quote_asset = 'USDQ'
  JOIN symbols xs ON xs.base_asset = xq.base_asset AND xs.quote_asset = 'USDQ'
  WHERE xq.quote_asset <> 'USDQ'
)
SELECT epoch_ms(a.ws) AS window_start, t.asset, t.via, a.vwap * b.vwap AS implied, c.vwap AS direct,
       a.vwap * b.vwap / c.vwap - 1 AS edge
FROM tri t
JOIN iv a ON a.symbol = t.xq
JOIN iv b ON b.symbol = t.qs AND b.ws = a.ws
JOIN iv c ON c.symbol = t.xs AND c.ws = a.ws
WHERE a.vwap IS NOT NULL AND b.vwap IS NOT NULL AND c.vwap IS NOT NULL
