-- Every receipt with its cashier, its lines and its payments nested in id order.
WITH r AS (SELECT DISTINCT * FROM receipts),
     l AS (SELECT DISTINCT id, sale_id, product_id, barcode, product_name, quantity, unit_price, discount, total_price
           FROM receipt_lines),
     p AS (SELECT DISTINCT id, sale_id, payment_method, amount, status, created_at, completed_at FROM payments),
     li AS (SELECT sale_id, list({'id': id, 'product_id': product_id, 'barcode': barcode, 'product_name': product_name,
                                  'quantity': quantity, 'unit_price': unit_price, 'discount': discount,
                                  'total_price': total_price} ORDER BY id) AS items
            FROM l GROUP BY sale_id),
     pa AS (SELECT sale_id, list({'id': id, 'payment_method': payment_method, 'amount': amount, 'status': status,
                                  'created_at': created_at, 'completed_at': completed_at} ORDER BY id) AS payments
            FROM p GROUP BY sale_id)
SELECT r.id, r.receipt_number, r.cashier_id, u.username AS cashier_username, u.full_name AS cashier_name,
       r.subtotal, r.discount, r.tax, r.total_amount, r.status, r.created_at, r.completed_at,
       coalesce(li.items, []) AS items, coalesce(pa.payments, []) AS payments
FROM r LEFT JOIN staff u ON u.id = r.cashier_id
       LEFT JOIN li ON li.sale_id = r.id
       LEFT JOIN pa ON pa.sale_id = r.id
