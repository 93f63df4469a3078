-- Scan lookup of code 6000000000035.
SELECT id, barcode, name, description, selling_price, quantity, minimum_stock, category, unit,
       quantity > 0 AS in_stock
FROM products
WHERE is_active AND barcode = '6000000000035'
ORDER BY id
LIMIT 1
