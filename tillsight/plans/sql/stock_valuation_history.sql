-- Balance of every product at every month end, valued at its buying price and summed by category.
WITH m AS (
  SELECT DISTINCT s.id, s.quantity, s.created_at, p.buying_price,
         nullif(lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')), '') AS category
  FROM stock_movements s JOIN products p ON p.id = s.product_id),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)),
                                INTERVAL 1 MONTH)) AS month FROM m)
SELECT last_day(month) AS month_end, category, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * buying_price) AS cost_value
FROM months JOIN m ON m.created_at < month + INTERVAL 1 MONTH GROUP BY month, category
