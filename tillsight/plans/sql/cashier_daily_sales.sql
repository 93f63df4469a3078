-- Completed sales per cashier per UTC day up to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, cashier_id, created_at, total_amount FROM receipts
           WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT cashier_id, CAST(timezone('UTC', created_at) AS DATE) AS sale_date,
       count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales,
       -- half-up rounding in exact integer cents (sums are never negative here)
       CAST(CAST((CAST(sum(total_amount) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(22,0)) * 0.01 AS DECIMAL(22,2)) AS average_sale
FROM r
GROUP BY 1, 2
