-- Till search for 'milk': active products whose barcode or name contains it, any case, first 30.
SELECT id, barcode, name, selling_price, quantity, category, unit
FROM products
WHERE is_active AND (lower(barcode) LIKE '%milk%' OR lower(name) LIKE '%milk%')
ORDER BY name COLLATE "binary", id
LIMIT 30
