-- Sessions removed (expired before 2026-06-30 12:00 UTC) and kept.
WITH s AS (SELECT DISTINCT * FROM staff_sessions)
SELECT count(DISTINCT id) FILTER (WHERE expires_at < TIMESTAMPTZ '2026-06-30 12:00:00+00') AS removed,
       count(DISTINCT id) FILTER (WHERE expires_at >= TIMESTAMPTZ '2026-06-30 12:00:00+00') AS kept
FROM s
