-- Removed, live and kept sessions at 2026-06-30 12:00 UTC.
WITH s AS (SELECT DISTINCT id, login_at, expires_at FROM staff_sessions)
SELECT count(*) FILTER (WHERE expires_at < TIMESTAMPTZ '2026-06-30 12:00:00+00') AS removed,
       count(*) FILTER (WHERE login_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'
                          AND expires_at > TIMESTAMPTZ '2026-06-30 12:00:00+00') AS live,
       count(*) FILTER (WHERE expires_at >= TIMESTAMPTZ '2026-06-30 12:00:00+00') AS kept
FROM s
