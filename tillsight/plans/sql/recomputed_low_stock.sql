-- Active products whose ledger balance is at or below minimum stock.
WITH b AS (SELECT product_id, sum(quantity) AS bal
           FROM (SELECT DISTINCT id, product_id, quantity FROM stock_movements) m GROUP BY product_id)
SELECT p.id, p.name, CAST(coalesce(b.bal, 0) AS BIGINT) AS ledger_quantity,
       p.quantity AS stored_quantity, p.minimum_stock
FROM products p LEFT JOIN b ON b.product_id = p.id
WHERE p.is_active AND coalesce(b.bal, 0) <= p.minimum_stock
ORDER BY ledger_quantity, p.name COLLATE "binary", p.id
