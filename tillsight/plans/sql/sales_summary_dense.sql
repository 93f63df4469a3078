-- Completed sales for each of the 7 UTC days ending 2026-06-30 12:00 UTC, zero days included.
WITH days AS (SELECT CAST(d AS DATE) AS sale_date
              FROM generate_series(DATE '2026-06-24', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
     r AS (SELECT DISTINCT id, created_at, total_amount FROM receipts
           WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT days.sale_date,
       CAST(count(r.id) AS INTEGER) AS transactions,
       CAST(coalesce(sum(r.total_amount), 0) AS DECIMAL(22,2)) AS sales
FROM days LEFT JOIN r ON CAST(timezone('UTC', r.created_at) AS DATE) = days.sale_date
GROUP BY 1
ORDER BY 1
