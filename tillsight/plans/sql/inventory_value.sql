-- Active stock value per stored category, plus a grand total row.
WITH p AS (SELECT * FROM products WHERE is_active)
SELECT category, false AS is_total, count(*) AS products, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * buying_price) AS DECIMAL(38,2)) AS cost_value,
       CAST(sum(quantity * selling_price) AS DECIMAL(38,2)) AS retail_value,
       CAST(sum(quantity * selling_price) - sum(quantity * buying_price) AS DECIMAL(38,2)) AS margin_value
FROM p GROUP BY category
UNION ALL
SELECT NULL, true, count(*), CAST(coalesce(sum(quantity), 0) AS BIGINT),
       CAST(coalesce(sum(quantity * buying_price), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(quantity * selling_price), 0) AS DECIMAL(38,2)),
       CAST(coalesce(sum(quantity * selling_price), 0) - coalesce(sum(quantity * buying_price), 0) AS DECIMAL(38,2))
FROM p
