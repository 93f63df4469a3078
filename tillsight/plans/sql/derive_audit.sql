-- Audit rows rebuilt for completed sales, manual stock changes and logins.
SELECT 'CREATE_SALE' AS action, id AS source_id, cashier_id AS user_id, 'sale' AS entity_type, id AS entity_id,
       'Cash sale ' || receipt_number || ' completed for KES ' ||
       CASE WHEN CAST(total_amount AS VARCHAR) LIKE '%.%'
            THEN rtrim(rtrim(CAST(total_amount AS VARCHAR), '0'), '.') ELSE CAST(total_amount AS VARCHAR) END
         AS description,
       created_at
FROM (SELECT DISTINCT * FROM receipts) r WHERE status = 'completed'
UNION ALL
SELECT 'STOCK_ADJUSTMENT', m.id, m.user_id, 'product', m.product_id,
       p.name || ': ' || CAST(m.quantity_before AS VARCHAR) || ' -> ' || CAST(m.quantity_after AS VARCHAR),
       m.created_at
FROM (SELECT DISTINCT * FROM stock_movements) m JOIN products p ON p.id = m.product_id
WHERE m.movement_type IN ('purchase', 'return', 'adjustment', 'damage')
UNION ALL
SELECT 'LOGIN', s.id, s.user_id, NULL, NULL, u.role || ' logged in', s.login_at
FROM (SELECT DISTINCT * FROM staff_sessions) s JOIN staff u ON u.id = s.user_id
