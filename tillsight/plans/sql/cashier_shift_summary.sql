-- Receipts, payments and voids of each shift, by joining each shift with what fell into it.
WITH r AS (SELECT DISTINCT * FROM receipts),
rung AS (
  SELECT s.id, count(*) AS n, count(*) FILTER (r.status = 'completed') AS c,
         sum(r.total_amount) FILTER (r.status = 'completed') AS cs,
         count(*) FILTER (r.status IN ('cancelled', 'refunded')) AS v,
         sum(r.total_amount) FILTER (r.status IN ('cancelled', 'refunded')) AS vs
  FROM cashier_shifts s JOIN r ON r.cashier_id = s.cashier_id AND r.created_at >= s.opened_at
   AND (s.closed_at IS NULL OR r.created_at < s.closed_at) GROUP BY s.id),
paid AS (
  SELECT s.id, sum(p.amount) FILTER (p.payment_method = 'cash') AS cash,
         sum(p.amount) FILTER (p.payment_method = 'mpesa') AS mpesa,
         sum(p.amount) FILTER (p.payment_method = 'card') AS card
  FROM cashier_shifts s JOIN r ON r.cashier_id = s.cashier_id
  JOIN (SELECT DISTINCT * FROM payments) p ON p.sale_id = r.id AND p.status = 'completed'
   AND p.created_at >= s.opened_at AND (s.closed_at IS NULL OR p.created_at < s.closed_at) GROUP BY s.id)
SELECT s.id, s.cashier_id, s.opened_at, s.closed_at, coalesce(n, 0), coalesce(c, 0), coalesce(cs, 0),
       coalesce(cash, 0), coalesce(mpesa, 0), coalesce(card, 0), coalesce(v, 0), coalesce(vs, 0)
FROM cashier_shifts s LEFT JOIN rung ON rung.id = s.id LEFT JOIN paid ON paid.id = s.id
