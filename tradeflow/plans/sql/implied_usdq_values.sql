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
), edges AS (
  SELECT base_asset AS src, quote_asset AS dst, symbol, false AS inverted FROM symbols WHERE status = 'TRADING'
  UNION ALL
  SELECT quote_asset, base_asset, symbol, true FROM symbols WHERE status = 'TRADING'
), paths AS (
  SELECT * FROM (
    WITH RECURSIVE p(asset, symbols, inverted, visited) AS (
      SELECT src, [symbol], [inverted], [src, dst] FROM edges WHERE dst = 'USDQ'
      UNION ALL
      SELECT e.src, list_prepend(e.symbol, p.symbols), list_prepend(e.inverted, p.inverted), list_prepend(e.src, p.visited)
      FROM p JOIN edges e ON e.dst = p.asset
      WHERE NOT list_contains(p.visited, e.src) AND len(p.symbols) < 3
    )
    SELECT asset, CAST(len(symbols) AS INTEGER) AS hops, symbols, inverted FROM p WHERE asset <> 'USDQ'
  )
), cv AS (
  SELECT symbol, CAST(sum(CAST(price AS DECIMAL(30,8)) * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap
  FROM counted GROUP BY symbol
), hops AS (
  SELECT p.asset, p.symbols, p.hops, h.i, p.symbols[h.i] AS sym, p.inverted[h.i] AS inv
  FROM paths p, LATERAL (SELECT unnest(range(1, p.hops + 1)) AS i) h
), priced AS (
  SELECT h.asset, h.symbols, h.hops, count(cv.vwap) AS n_priced,
         product(CASE WHEN h.inv THEN 1.0 / cv.vwap ELSE cv.vwap END) AS value
  FROM hops h LEFT JOIN cv ON cv.symbol = h.sym GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY hops, symbols) AS rn FROM priced WHERE n_priced = hops
)
SELECT asset, hops, symbols, value FROM ranked WHERE rn = 1
