-- Completed sales per ISO weekday and UTC hour, 2026-06-01 to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, timezone('UTC', created_at) AS t, total_amount FROM receipts
           WHERE status = 'completed'
             AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales, count(DISTINCT CAST(t AS DATE)) AS days,
       -- half-up rounding in exact integer cents (sums are never negative here)
       CAST(CAST((CAST(sum(total_amount) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(22,0)) * 0.01
            AS DECIMAL(22,2)) AS average_sale
FROM r GROUP BY 1, 2
