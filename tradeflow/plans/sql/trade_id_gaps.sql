WITH ids AS (SELECT DISTINCT symbol, trade_id FROM trade_ticks WHERE trade_id IS NOT NULL),
paired AS (SELECT symbol, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS after_id,
                  trade_id AS before_id FROM ids)
SELECT symbol, after_id, before_id, before_id - after_id - 1 AS missing
FROM paired WHERE before_id - after_id > 1
