-- Live sessions of active staff by role at 2026-06-30 12:00 UTC.
WITH live AS (SELECT DISTINCT s.id, u.role
              FROM staff_sessions s JOIN staff u ON u.id = s.user_id AND u.is_active
              WHERE s.login_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
                AND s.expires_at > TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT count(*) FILTER (WHERE role = 'admin') AS admins,
       count(*) FILTER (WHERE role = 'cashier') AS cashiers
FROM live
