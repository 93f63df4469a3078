-- Completed sales per UTC day with completed payments by method, up to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, created_at, total_amount FROM receipts
           WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     p AS (SELECT DISTINCT id, sale_id, payment_method, amount FROM payments WHERE status = 'completed'),
     per AS (SELECT sale_id,
                    sum(amount) FILTER (WHERE payment_method = 'cash') AS cash,
                    sum(amount) FILTER (WHERE payment_method = 'mpesa') AS mpesa,
                    sum(amount) FILTER (WHERE payment_method = 'card') AS card
             FROM p GROUP BY sale_id)
SELECT CAST(timezone('UTC', r.created_at) AS DATE) AS sale_date,
       count(*) AS transactions,
       CAST(sum(r.total_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(coalesce(sum(per.cash), 0) AS DECIMAL(22,2)) AS cash,
       CAST(coalesce(sum(per.mpesa), 0) AS DECIMAL(22,2)) AS mpesa,
       CAST(coalesce(sum(per.card), 0) AS DECIMAL(22,2)) AS card
FROM r LEFT JOIN per ON per.sale_id = r.id
GROUP BY 1
ORDER BY 1
