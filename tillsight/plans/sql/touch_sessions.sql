-- Session last activity raised to the user's latest audited action inside the session.
WITH s AS (SELECT DISTINCT id, user_id, login_at, expires_at, last_activity FROM staff_sessions),
     a AS (SELECT DISTINCT id, user_id, created_at FROM audit_logs),
     m AS (SELECT s.id, max(a.created_at) AS latest_action
           FROM s LEFT JOIN a ON a.user_id = s.user_id AND a.created_at >= s.login_at AND a.created_at < s.expires_at
           GROUP BY s.id)
SELECT s.id AS session_id, s.user_id, s.last_activity, m.latest_action,
       greatest(s.last_activity, coalesce(m.latest_action, s.last_activity)) AS last_activity_new,
       coalesce(m.latest_action > s.last_activity, false) AS changed
FROM s JOIN m ON m.id = s.id
