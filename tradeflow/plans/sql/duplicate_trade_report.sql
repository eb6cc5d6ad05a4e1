SELECT symbol, trade_id, count(*) AS copies, count(DISTINCT ingest_time) AS arrivals,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest,
       CAST(floor((epoch_us(max(ingest_time)) - epoch_us(min(ingest_time))) / 1000) AS BIGINT) AS redelivery_delay_ms
FROM trade_ticks GROUP BY symbol, trade_id HAVING count(*) >= 2
