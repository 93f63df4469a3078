-- Outcome of every barcode scanned into a cart.
WITH s AS (SELECT c.cart_id, CAST(u.pos AS INTEGER) AS line, trim(u.item.barcode) AS code
           FROM carts c, LATERAL (SELECT unnest(c.lines) AS item, generate_subscripts(c.lines, 1) AS pos) u),
     b AS (SELECT barcode, min(id) AS product_id, arg_min(quantity, id) AS qty
           FROM products WHERE is_active GROUP BY barcode)
SELECT s.cart_id, s.line, s.code,
       CASE WHEN s.code IS NULL OR s.code = '' THEN NULL ELSE b.product_id END AS product_id,
       CASE WHEN s.code IS NULL OR s.code = '' THEN 'missing'
            WHEN b.product_id IS NULL THEN 'not_found'
            WHEN b.qty <= 0 THEN 'out_of_stock' ELSE 'ok' END AS status
FROM s LEFT JOIN b ON b.barcode = s.code
