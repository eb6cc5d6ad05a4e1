WITH typed AS (
  SELECT symbol, trade_id, buyer_order_id, seller_order_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(price) AS DECIMAL(18,8)) END AS price,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})')
              THEN TRY_CAST(trim(qty) AS DECIMAL(18,8)) END AS qty
  FROM trade_ticks
), counted AS (
  SELECT symbol, trade_id, min(qty) AS qty, min(buyer_order_id) AS buyer_order_id, min(seller_order_id) AS seller_order_id
  FROM typed WHERE price > 0 AND qty >= 0 GROUP BY symbol, trade_id
), sides AS (
  SELECT symbol, qty, buyer_order_id AS order_id FROM counted
  UNION ALL
  SELECT symbol, qty, seller_order_id FROM counted
), owners AS (
  SELECT order_id, min(account_id) AS account_id FROM order_accounts WHERE account_id IS NOT NULL GROUP BY order_id
), totals AS (
  SELECT symbol, sum(qty) AS total FROM sides GROUP BY symbol
)
SELECT s.symbol, o.account_id, CAST(sum(s.qty) AS DOUBLE) AS traded_qty,
       CAST(sum(s.qty) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE) AS volume_share
FROM sides s JOIN owners o USING (order_id) JOIN totals t USING (symbol)
GROUP BY s.symbol, o.account_id
HAVING sum(s.qty) * 100 > any_value(t.total)
