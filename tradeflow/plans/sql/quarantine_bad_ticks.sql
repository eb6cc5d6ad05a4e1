WITH typed AS (
  SELECT symbol, trade_id, ingest_time, price AS price_text, qty AS qty_text,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(price) AS DECIMAL(18,8)) END AS p,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(qty) AS DECIMAL(18,8)) END AS q
  FROM trade_ticks
)
SELECT symbol, trade_id, ingest_time, price_text, qty_text,
       CASE WHEN p IS NULL THEN 'price_invalid' WHEN q IS NULL THEN 'qty_invalid'
            WHEN p <= 0 THEN 'price_not_positive' WHEN q < 0 THEN 'qty_negative' END AS reason
FROM typed WHERE p IS NULL OR q IS NULL OR p <= 0 OR q < 0
