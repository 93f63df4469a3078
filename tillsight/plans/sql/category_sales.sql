-- Units, revenue and receipts per UTC day and normalised category, 2026-06-01 to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, created_at FROM receipts
           WHERE status = 'completed'
             AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     l AS (SELECT DISTINCT id, sale_id, product_id, quantity, total_price FROM receipt_lines),
     p AS (SELECT id, nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category FROM products)
SELECT CAST(timezone('UTC', r.created_at) AS DATE) AS sale_date, p.category,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.total_price) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT l.sale_id) AS receipts
FROM l JOIN r ON r.id = l.sale_id LEFT JOIN p ON p.id = l.product_id
GROUP BY 1, 2
