-- Live sessions at 2026-06-30 12:00 UTC, newest login first.
WITH s AS (SELECT DISTINCT id, user_id, login_at, last_activity, expires_at, ip_address FROM staff_sessions
           WHERE login_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
             AND expires_at > TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT s.id AS session_id, s.user_id, u.username, u.full_name, u.role, s.login_at, s.last_activity,
       s.expires_at, s.ip_address
FROM s JOIN staff u ON u.id = s.user_id
ORDER BY s.login_at DESC, s.id DESC
