-- Recomputed running balance per product in (created_at, id) order.
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT id, product_id, created_at, movement_type, quantity,
       CAST(sum(quantity) OVER w - quantity AS BIGINT) AS balance_before,
       CAST(sum(quantity) OVER w AS BIGINT) AS balance_after,
       quantity_before AS recorded_before, quantity_after AS recorded_after
FROM m
WINDOW w AS (PARTITION BY product_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
