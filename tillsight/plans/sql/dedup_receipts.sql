-- Every receipt once.
SELECT DISTINCT id, receipt_number, cashier_id, total_amount, status, created_at, completed_at FROM receipts
