-- Logins and logouts per staff member per UTC day.
WITH a AS (SELECT DISTINCT id, user_id, action, created_at FROM audit_logs
           WHERE action IN ('LOGIN', 'LOGOUT'))
SELECT a.user_id, CAST(timezone('UTC', a.created_at) AS DATE) AS activity_date, u.username,
       count(*) FILTER (WHERE action = 'LOGIN') AS logins,
       count(*) FILTER (WHERE action = 'LOGOUT') AS logouts,
       min(a.created_at) FILTER (WHERE action = 'LOGIN') AS first_login,
       max(a.created_at) FILTER (WHERE action = 'LOGOUT') AS last_logout
FROM a LEFT JOIN staff u ON u.id = a.user_id
GROUP BY 1, 2, 3
