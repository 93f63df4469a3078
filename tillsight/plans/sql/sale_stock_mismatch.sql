-- Units sold on receipts against units taken from stock, where they differ.
WITH sold AS (
  SELECT r.receipt_number AS n, l.product_id AS p, sum(l.quantity) AS q
  FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON r.id = l.sale_id
  WHERE r.status IN ('completed', 'refunded') AND l.product_id IS NOT NULL GROUP BY ALL),
moved AS (
  SELECT reference AS n, product_id AS p, -sum(quantity) AS q
  FROM (SELECT DISTINCT * FROM stock_movements) WHERE movement_type = 'sale' GROUP BY ALL)
SELECT coalesce(sold.n, moved.n), coalesce(sold.p, moved.p), coalesce(sold.q, 0)::BIGINT, coalesce(moved.q, 0)::BIGINT
FROM sold FULL JOIN moved ON sold.n = moved.n AND sold.p = moved.p
WHERE coalesce(sold.q, 0) <> coalesce(moved.q, 0)
