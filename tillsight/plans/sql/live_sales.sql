-- Completed receipts per UTC day over the whole receipts table, each id once.
WITH r AS (SELECT DISTINCT id, created_at, total_amount FROM receipts WHERE status = 'completed')
SELECT CAST(date_trunc('day', timezone('UTC', created_at)) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('day', timezone('UTC', created_at)) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       count(*) AS transactions, CAST(sum(total_amount) AS DECIMAL(22,2)) AS sales
FROM r GROUP BY 1, 2
