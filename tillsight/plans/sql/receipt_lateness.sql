-- Receipts created before the latest receipt that arrived (by id) ahead of them.
WITH r AS (SELECT DISTINCT id, created_at FROM receipts),
     h AS (SELECT id, created_at,
                  max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
           FROM r)
SELECT id, created_at, high_mark,
       CAST(floor((epoch_us(high_mark) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM h WHERE high_mark > created_at
