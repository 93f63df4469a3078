-- First 100 active products at or below minimum stock.
SELECT id, barcode, name, quantity, minimum_stock, selling_price, category
FROM products
WHERE is_active AND quantity <= minimum_stock
ORDER BY quantity, name COLLATE "binary", id
LIMIT 100
