WITH trades AS (SELECT DISTINCT symbol, trade_id, trade_time FROM trade_ticks)
SELECT symbol, epoch_ms(trade_time - trade_time % 3600000) AS hour_start, count(*) AS trades,
       count(*) / 3600.0 AS trades_per_second, max(trade_id) - min(trade_id) + 1 AS id_span
FROM trades GROUP BY 1, 2
