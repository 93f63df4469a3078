-- Movements that the stock on hand comes from when the oldest goods leave first.
WITH m AS (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements),
     b AS (SELECT product_id, sum(quantity) AS balance FROM m GROUP BY 1),
     a AS (SELECT m.*, balance, coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
           FROM m JOIN b USING (product_id) WHERE quantity > 0)
SELECT a.id AS movement_id, a.product_id, a.created_at AS received_at, least(a.quantity, balance - later)::BIGINT AS units_left,
       (least(a.quantity, balance - later)::BIGINT * buying_price)::DECIMAL(22, 2) AS cost_value
FROM a LEFT JOIN products p ON p.id = a.product_id WHERE balance > later
