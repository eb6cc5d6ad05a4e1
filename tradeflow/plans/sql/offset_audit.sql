SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM trade_wire GROUP BY topic, "partition"
