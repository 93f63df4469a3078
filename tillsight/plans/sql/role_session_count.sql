-- Live sessions per active-staff role at 2026-06-30 12:00 UTC, with the limit flag.
WITH roles AS (SELECT DISTINCT role FROM staff WHERE is_active),
     live AS (SELECT DISTINCT s.id, s.user_id, u.role
              FROM staff_sessions s JOIN staff u ON u.id = s.user_id AND u.is_active
              WHERE s.login_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
                AND s.expires_at > TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT roles.role, count(live.id) AS sessions, count(DISTINCT live.user_id) AS distinct_users,
       CASE roles.role WHEN 'admin' THEN count(live.id) >= 2
                       WHEN 'cashier' THEN count(live.id) >= 15 END AS limit_reached
FROM roles LEFT JOIN live ON live.role = roles.role
GROUP BY roles.role
