SELECT "partition", "offset", decode(value) AS json FROM trade_wire WHERE value IS NOT NULL AND octet_length(value) > 0
