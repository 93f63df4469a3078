-- Ledger rows and product quantities disagreeing with the ledger recomputed in id order.
WITH m AS (SELECT DISTINCT id, product_id, quantity, quantity_before, quantity_after FROM stock_movements),
     r AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY id) AS rec,
                  coalesce(lag(quantity_after) OVER (PARTITION BY product_id ORDER BY id), 0) AS prev
           FROM m)
SELECT 'movement' AS kind, id, 'arithmetic' AS issue, product_id,
       CAST(quantity_before + quantity AS BIGINT) AS expected, CAST(quantity_after AS BIGINT) AS actual
FROM r WHERE quantity_after <> quantity_before + quantity
UNION ALL
SELECT 'movement', id, 'chain', product_id, CAST(prev AS BIGINT), CAST(quantity_before AS BIGINT)
FROM r WHERE quantity_before <> prev
UNION ALL
SELECT 'movement', id, 'balance', product_id, CAST(rec AS BIGINT), CAST(quantity_after AS BIGINT)
FROM r WHERE quantity_after <> rec
UNION ALL
SELECT 'product', p.id, 'final', p.id, CAST(coalesce(b.bal, 0) AS BIGINT), CAST(p.quantity AS BIGINT)
FROM products p LEFT JOIN (SELECT product_id, sum(quantity) AS bal FROM m GROUP BY product_id) b
  ON b.product_id = p.id
WHERE p.quantity <> coalesce(b.bal, 0)
