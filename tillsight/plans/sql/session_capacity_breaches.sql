-- Logins that found their role already at its concurrent-session limit.
WITH s AS (SELECT DISTINCT x.id, x.user_id, x.login_at, x.expires_at, u.role
           FROM staff_sessions x JOIN staff u ON u.id = x.user_id AND u.is_active),
     c AS (SELECT a.id AS session_id, a.user_id, a.role, a.login_at,
                  (SELECT count(*) FROM s b WHERE b.role = a.role AND b.id <> a.id
                     AND (b.login_at < a.login_at OR (b.login_at = a.login_at AND b.id < a.id))
                     AND b.expires_at > a.login_at) AS live_before
           FROM s a)
SELECT * FROM c
WHERE live_before >= CASE role WHEN 'admin' THEN 2 WHEN 'cashier' THEN 15 END
