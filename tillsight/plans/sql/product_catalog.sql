-- The whole catalogue, newest first.
SELECT id, barcode, name, description, buying_price, selling_price, quantity, minimum_stock, category,
       unit, is_active, created_at, updated_at
FROM products
ORDER BY created_at DESC, id DESC
