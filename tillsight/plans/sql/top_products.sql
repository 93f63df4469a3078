-- Ten best sellers over the 31 UTC dates ending 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id FROM receipts
           WHERE status = 'completed'
             AND created_at >= TIMESTAMPTZ '2026-05-31 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     l AS (SELECT DISTINCT id, sale_id, product_id, product_name, quantity, total_price FROM receipt_lines)
SELECT l.product_id, l.product_name,
       CAST(sum(l.quantity) AS INTEGER) AS quantity_sold,
       CAST(sum(l.total_price) AS DECIMAL(22,2)) AS revenue
FROM l JOIN r ON r.id = l.sale_id
GROUP BY 1, 2
ORDER BY quantity_sold DESC, revenue DESC, product_id ASC NULLS LAST, product_name COLLATE "binary" ASC
LIMIT 10
