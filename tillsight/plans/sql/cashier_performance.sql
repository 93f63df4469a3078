-- Cashiers with today's completed sales and a live-session flag at 2026-06-30 12:00 UTC.
WITH t AS (SELECT DISTINCT id, cashier_id, total_amount FROM receipts
           WHERE status = 'completed'
             AND created_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT u.id, u.username, u.full_name, u.is_active,
       CAST((SELECT count(*) FROM t WHERE t.cashier_id = u.id) AS INTEGER) AS today_transactions,
       CAST((SELECT coalesce(sum(total_amount), 0) FROM t WHERE t.cashier_id = u.id) AS DECIMAL(22,2)) AS today_sales,
       EXISTS (SELECT 1 FROM staff_sessions s WHERE s.user_id = u.id
               AND s.login_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
               AND s.expires_at > TIMESTAMPTZ '2026-06-30 12:00:00+00') AS currently_logged_in
FROM staff u
WHERE u.role = 'cashier'
ORDER BY today_sales DESC, u.id
