-- Latest 20 receipt/payment rows at 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, receipt_number, total_amount, status, created_at, cashier_id FROM receipts
           WHERE created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     p AS (SELECT DISTINCT id, sale_id, payment_method, status FROM payments)
SELECT r.id, r.receipt_number, r.total_amount, r.status, r.created_at,
       u.username AS cashier_username, u.full_name AS cashier_name,
       p.id AS payment_id, p.payment_method, p.status AS payment_status
FROM r LEFT JOIN staff u ON u.id = r.cashier_id
       LEFT JOIN p ON p.sale_id = r.id
ORDER BY r.created_at DESC, r.id DESC, p.id ASC NULLS LAST
LIMIT 20
