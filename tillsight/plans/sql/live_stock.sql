-- Stock per product from the whole ledger, each movement once.
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS balance, count(*) AS movements, max(created_at) AS last_movement_at
FROM (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements) m
GROUP BY product_id
