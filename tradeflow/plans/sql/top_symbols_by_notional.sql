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
), valued AS (
  SELECT c.symbol, c.trade_id, c.trade_time, c.price, c.qty, s.quote_asset
  FROM counted c JOIN symbols s USING (symbol)
), quotes AS (
  SELECT s.base_asset AS asset, c.trade_time AS t, arg_max(CAST(c.price AS DOUBLE), c.trade_id) AS qp
  FROM counted c JOIN symbols s USING (symbol) WHERE s.quote_asset = 'USDQ' GROUP BY 1, 2
), priced AS (
  SELECT v.symbol, v.trade_id, v.trade_time,
         CAST(CAST(v.price AS DECIMAL(30,8)) * v.qty AS DOUBLE) AS notional,
         CASE WHEN v.quote_asset = 'USDQ' THEN 1.0 ELSE q.qp END AS quote_usdq_price
  FROM valued v ASOF LEFT JOIN quotes q ON q.asset = v.quote_asset AND v.trade_time >= q.t
), usdq AS (
  SELECT symbol, trade_id, epoch_ms(trade_time) AS trade_time, trade_time AS t_ms, notional, quote_usdq_price,
         notional * quote_usdq_price AS usdq_notional
  FROM priced
), daily AS (
  SELECT CAST(trade_time AS DATE) AS trade_date, symbol, sum(usdq_notional) AS usdq_volume
  FROM usdq WHERE usdq_notional IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY usdq_volume DESC, symbol) AS INTEGER) AS rank
  FROM daily
)
SELECT trade_date, rank, symbol, usdq_volume FROM ranked WHERE rank <= 10
