-- Pairs of products on the same completed receipt, by a self-join of the baskets.
WITH b AS (
  SELECT DISTINCT l.sale_id, l.product_id AS p FROM receipt_lines l JOIN receipts r ON r.id = l.sale_id
  WHERE r.status = 'completed' AND l.product_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.p < y.p GROUP BY ALL)
SELECT a, b, pairs.n, na.n, nb.n,
       pairs.n * (SELECT count(DISTINCT sale_id) FROM b)::DOUBLE / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.p = a JOIN n nb ON nb.p = b
