-- Child rows pointing at a missing parent, per reference between shop tables.
WITH refs AS (
  SELECT 'staff_sessions' AS child_table, 'user_id' AS child_column, 'staff' AS parent_table, id, user_id AS v,
         user_id IN (SELECT id FROM staff) AS ok FROM staff_sessions
  UNION ALL SELECT 'products', 'created_by', 'staff', id, created_by, created_by IN (SELECT id FROM staff) FROM products
  UNION ALL SELECT 'stock_movements', 'user_id', 'staff', id, user_id, user_id IN (SELECT id FROM staff) FROM stock_movements
  UNION ALL SELECT 'receipts', 'cashier_id', 'staff', id, cashier_id, cashier_id IN (SELECT id FROM staff) FROM receipts
  UNION ALL SELECT 'cashier_shifts', 'cashier_id', 'staff', id, cashier_id, cashier_id IN (SELECT id FROM staff) FROM cashier_shifts
  UNION ALL SELECT 'audit_logs', 'user_id', 'staff', id, user_id, user_id IN (SELECT id FROM staff) FROM audit_logs
  UNION ALL SELECT 'stock_movements', 'product_id', 'products', id, product_id, product_id IN (SELECT id FROM products) FROM stock_movements
  UNION ALL SELECT 'receipt_lines', 'product_id', 'products', id, product_id, product_id IN (SELECT id FROM products) FROM receipt_lines
  UNION ALL SELECT 'receipt_lines', 'sale_id', 'receipts', id, sale_id, sale_id IN (SELECT id FROM receipts) FROM receipt_lines
  UNION ALL SELECT 'payments', 'sale_id', 'receipts', id, sale_id, sale_id IN (SELECT id FROM receipts) FROM payments),
  d AS (SELECT DISTINCT * FROM refs WHERE v IS NOT NULL)
SELECT child_table, child_column, parent_table, count(DISTINCT id) AS child_rows,
       count(DISTINCT id) FILTER (WHERE NOT ok) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS orphan_values
FROM d GROUP BY 1, 2, 3
