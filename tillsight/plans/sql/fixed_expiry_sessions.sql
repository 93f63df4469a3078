-- Sessions of active staff per role and UTC hour they overlap, and logins in that hour.
WITH s AS (SELECT DISTINCT x.id, x.login_at, x.expires_at, u.role
           FROM staff_sessions x JOIN staff u ON u.id = x.user_id AND u.is_active
           WHERE x.expires_at > x.login_at),
     h AS (SELECT s.role, s.login_at, hs AS hour_start
           FROM s, LATERAL (SELECT unnest(generate_series(date_trunc('hour', timezone('UTC', s.login_at)),
                                                          date_trunc('hour', timezone('UTC', s.expires_at) - INTERVAL 1 MICROSECOND),
                                                          INTERVAL 1 HOUR)) AS hs) g)
SELECT role, CAST(hour_start AS TIMESTAMP) AS hour_start, count(*) AS sessions,
       count(*) FILTER (WHERE date_trunc('hour', timezone('UTC', login_at)) = hour_start) AS logins
FROM h GROUP BY 1, 2
