-- Stock card: balances around each product's months with movements, and the change by type.
WITH c AS (
  SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start, sum(quantity) AS q,
         sum(quantity) FILTER (movement_type = 'opening') AS o, sum(quantity) FILTER (movement_type = 'purchase') AS p,
         sum(quantity) FILTER (movement_type = 'sale') AS s, sum(quantity) FILTER (movement_type = 'return') AS r,
         sum(quantity) FILTER (movement_type = 'adjustment') AS a, sum(quantity) FILTER (movement_type = 'damage') AS d
  FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY ALL)
SELECT product_id, month_start, CAST(sum(q) OVER w - q AS BIGINT), coalesce(o, 0)::BIGINT, coalesce(p, 0)::BIGINT,
       coalesce(s, 0)::BIGINT, coalesce(r, 0)::BIGINT, coalesce(a, 0)::BIGINT, coalesce(d, 0)::BIGINT,
       CAST(sum(q) OVER w AS BIGINT)
FROM c WINDOW w AS (PARTITION BY product_id ORDER BY month_start)
