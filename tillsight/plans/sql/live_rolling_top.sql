-- Top ten products by units in every 30-day window starting at a UTC midnight.
WITH r AS (SELECT DISTINCT id, created_at FROM receipts WHERE status = 'completed'),
     l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM receipt_lines WHERE product_id IS NOT NULL),
     s AS (SELECT l.product_id, l.quantity, CAST(date_trunc('day', timezone('UTC', r.created_at)) AS TIMESTAMP) AS d
           FROM l JOIN r ON r.id = l.sale_id),
     w AS (SELECT s.product_id, s.quantity, s.d - INTERVAL (k) DAY AS window_start
           FROM s, range(0, 30) t(k)),
     u AS (SELECT window_start, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM w GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id) AS rank FROM u)
SELECT window_start, window_start + INTERVAL 30 DAY AS window_end, CAST(rank AS INTEGER) AS rank, product_id, units
FROM ranked WHERE rank <= 10
