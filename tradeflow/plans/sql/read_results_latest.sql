WITH decoded AS (
  SELECT decode(key) AS symbol, "timestamp" AS ts, "partition" AS part, "offset" AS off,
         CASE WHEN regexp_full_match(trim(decode(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(decode(value)) AS DOUBLE) END AS vwap
  FROM vwap_feed
)
SELECT symbol, count(*) AS messages, count(*) FILTER (WHERE vwap IS NULL) AS bad_values,
       arg_max(vwap, (ts, part, off)) FILTER (WHERE vwap IS NOT NULL) AS vwap,
       arg_max(ts, (ts, part, off)) FILTER (WHERE vwap IS NOT NULL) AS published_at
FROM decoded GROUP BY symbol
