-- Completed sales today, this ISO week, this month and all time at 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, created_at, total_amount FROM receipts
           WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00'), 0) AS DECIMAL(22,2)) AS today_sales,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00') AS today_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00'), 0) AS DECIMAL(22,2)) AS week_sales,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00') AS week_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS DECIMAL(22,2)) AS month_sales,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00') AS month_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS all_sales,
       count(*) AS all_count
FROM r
