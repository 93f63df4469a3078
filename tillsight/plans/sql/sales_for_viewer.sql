-- Receipts visible to each staff member at 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, cashier_id, total_amount FROM receipts
           WHERE created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT u.id AS viewer_id, u.role,
       (SELECT count(*) FROM r WHERE u.role = 'admin' OR r.cashier_id = u.id) AS visible_receipts,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM r
        WHERE u.role = 'admin' OR r.cashier_id = u.id) AS visible_amount
FROM staff u
