WITH edges AS (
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
)
SELECT asset, hops, symbols, inverted FROM paths
