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
), messages AS (
  SELECT row_number() OVER () AS id, "partition", "offset", decode(key) AS symbol, "timestamp" AS published_at,
         CASE WHEN regexp_full_match(trim(decode(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(decode(value)) AS DOUBLE) END AS published
  FROM vwap_feed
), audited AS (
  SELECT m.id, count(c.symbol) AS trades,
         CAST(sum(CAST(c.price AS DECIMAL(30,8)) * c.qty) AS DOUBLE) / NULLIF(CAST(sum(c.qty) AS DOUBLE), 0) AS recomputed
  FROM messages m LEFT JOIN counted c ON c.symbol = m.symbol AND c.ingest_time <= m.published_at
  GROUP BY m.id
)
SELECT "partition", "offset", symbol, published_at, published, trades, recomputed, published / NULLIF(recomputed, 0) AS ratio
FROM messages JOIN audited USING (id)
