WITH texts AS (
  SELECT "partition", "offset", "timestamp" AS ts, value, CASE WHEN value IS NOT NULL THEN decode(value) END AS t
  FROM trade_wire
), objects AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object FROM texts
), fields AS (
  SELECT *, CASE WHEN is_object THEN json_extract_string(t, '$.p') END AS p,
            CASE WHEN is_object THEN json_extract_string(t, '$.q') END AS q
  FROM objects
), classified AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN NOT is_object THEN 'not_object'
              WHEN (p IS NOT NULL AND NOT coalesce(regexp_full_match(trim(p), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
                                                  AND TRY_CAST(trim(p) AS DECIMAL(18,8)) IS NOT NULL, false))
                OR (q IS NOT NULL AND NOT coalesce(regexp_full_match(trim(q), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
                                                  AND TRY_CAST(trim(q) AS DECIMAL(18,8)) IS NOT NULL, false))
                THEN 'bad_amount'
              WHEN p IS NULL OR q IS NULL THEN 'missing_amount'
              ELSE 'accepted' END AS outcome
  FROM fields
)
SELECT CAST(ts AS DATE) AS record_date, outcome, count(*) AS messages FROM classified GROUP BY 1, 2
