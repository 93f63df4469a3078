-- Receipts whose number or cashier name contains 'till', up to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, receipt_number, cashier_id, total_amount, status, created_at FROM receipts
           WHERE created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT r.id, r.receipt_number, r.cashier_id, u.username AS cashier_username, u.full_name AS cashier_name,
       r.total_amount, r.status, r.created_at
FROM r LEFT JOIN staff u ON u.id = r.cashier_id
WHERE contains(lower(r.receipt_number), 'till') OR contains(lower(u.username), 'till')
   OR contains(lower(u.full_name), 'till')
ORDER BY r.created_at DESC, r.id DESC
