-- Bursts of audited actions per user separated by at least 12 idle hours.
WITH a AS (SELECT DISTINCT id, user_id, action, created_at FROM audit_logs WHERE user_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                           OR created_at >= lag(created_at) OVER w + INTERVAL 12 HOUR THEN 1 ELSE 0 END AS new_session
           FROM a WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
     n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY created_at, id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT user_id, min(created_at) AS session_start, max(created_at) + INTERVAL 12 HOUR AS session_end,
       count(*) AS events, count(DISTINCT action) AS actions
FROM n GROUP BY user_id, k
