-- Dashboard headline figures at 2026-06-30 12:00 UTC.
WITH live AS (SELECT DISTINCT s.id, u.role
              FROM staff_sessions s JOIN staff u ON u.id = s.user_id AND u.is_active
              WHERE s.login_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
                AND s.expires_at > TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     today AS (SELECT DISTINCT id, total_amount FROM receipts
               WHERE status = 'completed'
                 AND created_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00'
                 AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT (SELECT count(*) FROM products WHERE is_active) AS total_products,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM products WHERE is_active) AS total_stock,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM today) AS today_sales,
       (SELECT count(*) FROM today) AS today_transactions,
       (SELECT count(*) FROM live WHERE role = 'cashier') AS active_cashiers,
       (SELECT count(*) FROM live WHERE role = 'admin') AS active_admins
