-- First page (50 rows) of staff 3's receipt history at 2026-06-30 12:00 UTC.
WITH v AS (SELECT id, role FROM staff WHERE id = 3),
     r AS (SELECT DISTINCT id, receipt_number, cashier_id, total_amount, status, created_at FROM receipts
           WHERE created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT r.id, r.receipt_number, r.cashier_id, u.username AS cashier_username, u.full_name AS cashier_name,
       r.total_amount, r.status, r.created_at
FROM r LEFT JOIN staff u ON u.id = r.cashier_id
WHERE EXISTS (SELECT 1 FROM v WHERE v.role = 'admin' OR r.cashier_id = v.id)
ORDER BY r.created_at DESC, r.id DESC
LIMIT 50 OFFSET 0
