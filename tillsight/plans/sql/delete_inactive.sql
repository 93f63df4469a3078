-- What deleting inactive staff and products does to the rows that name them.
WITH s AS (SELECT id FROM staff WHERE NOT is_active), p AS (SELECT id FROM products WHERE NOT is_active)
SELECT 'staff_sessions' AS table_name, id AS row_id, 'user_id' AS column_name, user_id AS parent_id, 'removed' AS effect
FROM staff_sessions WHERE user_id IN (FROM s)
UNION SELECT 'cashier_shifts', id, 'cashier_id', cashier_id, 'removed' FROM cashier_shifts WHERE cashier_id IN (FROM s)
UNION SELECT 'stock_movements', id, 'product_id', product_id, 'removed' FROM stock_movements WHERE product_id IN (FROM p)
UNION SELECT 'stock_movements', id, 'user_id', user_id, 'set_null' FROM stock_movements
WHERE user_id IN (FROM s) AND product_id NOT IN (FROM p)
UNION SELECT 'products', id, 'created_by', created_by, 'set_null' FROM products WHERE created_by IN (FROM s) AND is_active
UNION SELECT 'receipts', id, 'cashier_id', cashier_id, 'set_null' FROM receipts WHERE cashier_id IN (FROM s)
UNION SELECT 'audit_logs', id, 'user_id', user_id, 'set_null' FROM audit_logs WHERE user_id IN (FROM s)
UNION SELECT 'receipt_lines', id, 'product_id', product_id, 'set_null' FROM receipt_lines WHERE product_id IN (FROM p)
