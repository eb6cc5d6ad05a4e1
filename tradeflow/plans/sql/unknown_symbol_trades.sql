SELECT t.symbol, s.symbol IS NOT NULL AS listed, s.status, count(DISTINCT t.trade_id) AS trades,
       epoch_ms(min(t.trade_time)) AS first_trade_time, epoch_ms(max(t.trade_time)) AS last_trade_time
FROM trade_ticks t LEFT JOIN symbols s ON s.symbol = t.symbol
WHERE s.symbol IS NULL OR s.status <> 'TRADING'
GROUP BY t.symbol, s.symbol, s.status
