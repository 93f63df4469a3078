-- Live sessions per role at every instant a session of that role starts or ends.
WITH s AS (SELECT DISTINCT x.id, x.login_at, x.expires_at, u.role
           FROM staff_sessions x JOIN staff u ON u.id = x.user_id AND u.is_active),
     t AS (SELECT role, login_at AS "at" FROM s UNION SELECT role, expires_at FROM s),
     c AS (SELECT t.role, t."at",
                  (SELECT count(*) FROM s WHERE s.role = t.role AND s.login_at <= t."at" AND s.expires_at > t."at") AS live
           FROM t)
SELECT role, "at", live,
       CASE role WHEN 'admin' THEN live > 2 WHEN 'cashier' THEN live > 15 ELSE false END AS over_limit
FROM c
