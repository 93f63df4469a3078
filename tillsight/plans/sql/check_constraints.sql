-- Rows breaking an enumeration, range or not-null rule of the shop schema.
WITH v AS (
  SELECT 'staff' AS table_name, id AS row_id, unnest([
      CASE WHEN role IS NOT NULL AND role NOT IN ('admin', 'cashier') THEN 'role_enum' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN username IS NULL THEN 'username_not_null' END,
      CASE WHEN full_name IS NULL THEN 'full_name_not_null' END, CASE WHEN role IS NULL THEN 'role_not_null' END,
      CASE WHEN is_active IS NULL THEN 'is_active_not_null' END,
      CASE WHEN created_at IS NULL THEN 'created_at_not_null' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at_not_null' END]) AS rule FROM staff
  UNION ALL
  SELECT 'products', id, unnest([
      CASE WHEN buying_price < 0 THEN 'buying_price_range' END, CASE WHEN selling_price < 0 THEN 'selling_price_range' END,
      CASE WHEN quantity < 0 THEN 'quantity_range' END, CASE WHEN minimum_stock < 0 THEN 'minimum_stock_range' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN barcode IS NULL THEN 'barcode_not_null' END,
      CASE WHEN name IS NULL THEN 'name_not_null' END, CASE WHEN buying_price IS NULL THEN 'buying_price_not_null' END,
      CASE WHEN selling_price IS NULL THEN 'selling_price_not_null' END,
      CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
      CASE WHEN minimum_stock IS NULL THEN 'minimum_stock_not_null' END,
      CASE WHEN unit IS NULL THEN 'unit_not_null' END, CASE WHEN is_active IS NULL THEN 'is_active_not_null' END,
      CASE WHEN created_at IS NULL THEN 'created_at_not_null' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at_not_null' END]) FROM products
  UNION ALL
  SELECT 'stock_movements', id, unnest([
      CASE WHEN movement_type NOT IN ('opening', 'purchase', 'sale', 'return', 'adjustment', 'damage') THEN 'movement_type_enum' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
      CASE WHEN movement_type IS NULL THEN 'movement_type_not_null' END,
      CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
      CASE WHEN quantity_before IS NULL THEN 'quantity_before_not_null' END,
      CASE WHEN quantity_after IS NULL THEN 'quantity_after_not_null' END,
      CASE WHEN created_at IS NULL THEN 'created_at_not_null' END]) FROM stock_movements
  UNION ALL
  SELECT 'receipts', id, unnest([
      CASE WHEN status NOT IN ('pending', 'completed', 'cancelled', 'refunded') THEN 'status_enum' END,
      CASE WHEN subtotal < 0 THEN 'subtotal_range' END, CASE WHEN discount < 0 THEN 'discount_range' END,
      CASE WHEN tax < 0 THEN 'tax_range' END, CASE WHEN total_amount < 0 THEN 'total_amount_range' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN receipt_number IS NULL THEN 'receipt_number_not_null' END,
      CASE WHEN subtotal IS NULL THEN 'subtotal_not_null' END, CASE WHEN discount IS NULL THEN 'discount_not_null' END,
      CASE WHEN tax IS NULL THEN 'tax_not_null' END, CASE WHEN total_amount IS NULL THEN 'total_amount_not_null' END,
      CASE WHEN status IS NULL THEN 'status_not_null' END,
      CASE WHEN created_at IS NULL THEN 'created_at_not_null' END]) FROM receipts
  UNION ALL
  SELECT 'receipt_lines', id, unnest([
      CASE WHEN quantity <= 0 THEN 'quantity_range' END, CASE WHEN unit_price < 0 THEN 'unit_price_range' END,
      CASE WHEN discount < 0 THEN 'discount_range' END, CASE WHEN total_price < 0 THEN 'total_price_range' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN sale_id IS NULL THEN 'sale_id_not_null' END,
      CASE WHEN product_name IS NULL THEN 'product_name_not_null' END,
      CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
      CASE WHEN unit_price IS NULL THEN 'unit_price_not_null' END,
      CASE WHEN discount IS NULL THEN 'discount_not_null' END,
      CASE WHEN total_price IS NULL THEN 'total_price_not_null' END]) FROM receipt_lines
  UNION ALL
  SELECT 'payments', id, unnest([
      CASE WHEN payment_method NOT IN ('cash', 'mpesa', 'card') THEN 'payment_method_enum' END,
      CASE WHEN status NOT IN ('pending', 'completed', 'failed', 'cancelled', 'refunded') THEN 'status_enum' END,
      CASE WHEN amount <= 0 THEN 'amount_range' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN sale_id IS NULL THEN 'sale_id_not_null' END,
      CASE WHEN payment_method IS NULL THEN 'payment_method_not_null' END,
      CASE WHEN amount IS NULL THEN 'amount_not_null' END, CASE WHEN status IS NULL THEN 'status_not_null' END,
      CASE WHEN created_at IS NULL THEN 'created_at_not_null' END]) FROM payments
  UNION ALL
  SELECT 'cashier_shifts', id, unnest([
      CASE WHEN status NOT IN ('open', 'closed') THEN 'status_enum' END,
      CASE WHEN opening_cash < 0 THEN 'opening_cash_range' END, CASE WHEN closing_cash < 0 THEN 'closing_cash_range' END,
      CASE WHEN id IS NULL THEN 'id_not_null' END, CASE WHEN cashier_id IS NULL THEN 'cashier_id_not_null' END,
      CASE WHEN opening_cash IS NULL THEN 'opening_cash_not_null' END,
      CASE WHEN opened_at IS NULL THEN 'opened_at_not_null' END,
      CASE WHEN status IS NULL THEN 'status_not_null' END]) FROM cashier_shifts)
SELECT DISTINCT table_name, row_id, rule FROM v WHERE rule IS NOT NULL
