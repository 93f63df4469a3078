-- Units, revenue, cost and margin per product sold from 2026-06-01 to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id FROM receipts
           WHERE status = 'completed'
             AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     l AS (SELECT DISTINCT id, sale_id, product_id, quantity, total_price FROM receipt_lines)
SELECT p.id AS product_id, p.name,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(l.quantity * p.buying_price) AS DECIMAL(38,2)) AS cost,
       CAST(sum(l.total_price) - sum(l.quantity * p.buying_price) AS DECIMAL(38,2)) AS margin
FROM l JOIN r ON r.id = l.sale_id JOIN products p ON p.id = l.product_id
GROUP BY p.id, p.name
