-- Movements taking a product's running balance from above minimum stock to at or below it.
WITH m AS (SELECT DISTINCT x.id, x.product_id, x.quantity, x.created_at FROM stock_movements x),
     b AS (SELECT m.*, p.minimum_stock,
                  sum(m.quantity) OVER (PARTITION BY m.product_id ORDER BY m.created_at, m.id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
                  row_number() OVER (PARTITION BY m.product_id ORDER BY m.created_at, m.id) AS n
           FROM m JOIN products p ON p.id = m.product_id)
SELECT id AS movement_id, product_id, created_at AS alert_at, CAST(balance AS BIGINT) AS balance, minimum_stock
FROM b
WHERE balance <= minimum_stock AND (n = 1 OR balance - quantity > minimum_stock)
