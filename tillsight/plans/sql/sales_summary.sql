-- Completed sales per UTC day over the 7 days ending 2026-06-30 12:00 UTC.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS sale_date,
       CAST(count(*) AS INTEGER) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM (SELECT DISTINCT id, created_at, total_amount FROM receipts
      WHERE status = 'completed'
        AND created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00'
        AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00') r
GROUP BY 1
ORDER BY 1
