-- Completed receipts whose completed payments do not add up to the total.
WITH r AS (SELECT DISTINCT id, total_amount FROM receipts WHERE status = 'completed'),
     p AS (SELECT DISTINCT id, sale_id, amount, status FROM payments),
     j AS (SELECT r.id, r.total_amount,
                  CAST(coalesce((SELECT sum(amount) FROM p WHERE p.sale_id = r.id AND p.status = 'completed'), 0) AS DECIMAL(22,2)) AS paid,
                  (SELECT count(*) FROM p WHERE p.sale_id = r.id) AS payments
           FROM r)
SELECT id, total_amount, paid, payments, CAST(paid - total_amount AS DECIMAL(22,2)) AS difference
FROM j WHERE paid <> total_amount
