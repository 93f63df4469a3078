-- Values of unique columns held by two or more distinct rows.
WITH
  st AS (SELECT DISTINCT * FROM staff), se AS (SELECT DISTINCT * FROM staff_sessions),
  pr AS (SELECT DISTINCT * FROM products), sm AS (SELECT DISTINCT * FROM stock_movements),
  re AS (SELECT DISTINCT * FROM receipts), rl AS (SELECT DISTINCT * FROM receipt_lines),
  pa AS (SELECT DISTINCT * FROM payments), al AS (SELECT DISTINCT * FROM audit_logs),
  v AS (
    SELECT 'staff' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM st
    UNION ALL SELECT 'staff', 'username', username FROM st
    UNION ALL SELECT 'staff', 'username_ci', lower(username) FROM st
    UNION ALL SELECT 'staff_sessions', 'id', CAST(id AS VARCHAR) FROM se
    UNION ALL SELECT 'products', 'id', CAST(id AS VARCHAR) FROM pr
    UNION ALL SELECT 'products', 'barcode', barcode FROM pr
    UNION ALL SELECT 'stock_movements', 'id', CAST(id AS VARCHAR) FROM sm
    UNION ALL SELECT 'receipts', 'id', CAST(id AS VARCHAR) FROM re
    UNION ALL SELECT 'receipts', 'receipt_number', receipt_number FROM re
    UNION ALL SELECT 'receipt_lines', 'id', CAST(id AS VARCHAR) FROM rl
    UNION ALL SELECT 'payments', 'id', CAST(id AS VARCHAR) FROM pa
    UNION ALL SELECT 'audit_logs', 'id', CAST(id AS VARCHAR) FROM al)
SELECT table_name, column_name, value, count(*) AS rows
FROM v WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
