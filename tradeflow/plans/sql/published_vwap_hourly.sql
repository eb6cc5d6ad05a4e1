WITH decoded AS (
  SELECT decode(key) AS symbol, "timestamp" AS ts, "partition" AS part, "offset" AS off,
         CASE WHEN regexp_full_match(trim(decode(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(decode(value)) AS DOUBLE) END AS vwap
  FROM vwap_feed
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts::TIMESTAMP) AS hour_start, count(*) AS messages, count(vwap) AS usable,
       min(vwap) AS min_vwap, max(vwap) AS max_vwap,
       arg_max(vwap, (ts, part, off)) FILTER (WHERE vwap IS NOT NULL) AS last_vwap
FROM decoded GROUP BY 1, 2
