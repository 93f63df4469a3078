-- The sellable catalogue.
SELECT id, barcode, name, selling_price, quantity, minimum_stock, category, unit
FROM products WHERE is_active
