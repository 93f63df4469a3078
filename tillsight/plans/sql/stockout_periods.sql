-- Intervals in which a product's recomputed stock was at or below zero.
WITH m AS (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements),
     b AS (SELECT *, sum(quantity) OVER w AS bal,
                  lag(id) OVER (PARTITION BY product_id ORDER BY created_at, id) AS prev_id
           FROM m WINDOW w AS (PARTITION BY product_id ORDER BY created_at, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     f AS (SELECT *, bal - quantity AS before_bal,
                  (bal <= 0 AND (prev_id IS NULL OR bal - quantity > 0)) AS is_start
           FROM b),
     starts AS (SELECT product_id, created_at AS start_at, id AS start_id FROM f WHERE is_start),
     spans AS (SELECT s.product_id, s.start_at,
                      (SELECT min(e.created_at) FROM f e
                       WHERE e.product_id = s.product_id AND e.bal > 0
                         AND (e.created_at, e.id) > (s.start_at, s.start_id)) AS end_at,
                      s.start_id
               FROM starts s)
SELECT sp.product_id, sp.start_at, sp.end_at,
       CAST((SELECT min(x.bal) FROM f x WHERE x.product_id = sp.product_id
               AND (x.created_at, x.id) >= (sp.start_at, sp.start_id)
               AND (sp.end_at IS NULL OR x.created_at < sp.end_at
                    OR (x.created_at = sp.end_at AND x.bal <= 0))) AS BIGINT) AS lowest_balance
FROM spans sp
