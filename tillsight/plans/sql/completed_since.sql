-- Completed receipts from 2026-06-01 to 2026-06-30 12:00 UTC.
SELECT DISTINCT id, receipt_number, cashier_id, total_amount, created_at
FROM receipts
WHERE status = 'completed'
  AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
