-- Completed sales without a sale audit row, and sale audit rows naming no completed sale.
WITH r AS (SELECT DISTINCT id FROM receipts WHERE status = 'completed'),
     a AS (SELECT DISTINCT id, entity_id FROM audit_logs WHERE action = 'CREATE_SALE' AND entity_type = 'sale')
SELECT 'missing' AS issue, r.id AS sale_id, CAST(NULL AS BIGINT) AS audit_id
FROM r WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.entity_id = r.id)
UNION ALL
SELECT 'unexpected', a.entity_id, a.id
FROM a WHERE a.entity_id IS NULL OR NOT EXISTS (SELECT 1 FROM r WHERE r.id = a.entity_id)
