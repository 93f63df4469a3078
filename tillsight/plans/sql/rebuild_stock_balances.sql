-- Stored against ledger stock per catalogue product.
WITH m AS (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements),
     b AS (SELECT product_id, sum(quantity) AS q, count(*) AS n, max(created_at) AS last_at FROM m GROUP BY product_id)
SELECT p.id AS product_id, p.quantity AS stored_quantity, CAST(coalesce(b.q, 0) AS BIGINT) AS ledger_quantity,
       CAST(p.quantity - coalesce(b.q, 0) AS BIGINT) AS difference, coalesce(b.n, 0) AS movements,
       b.last_at AS last_movement_at
FROM products p LEFT JOIN b ON b.product_id = p.id
