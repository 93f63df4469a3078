-- Login lookup of 'TILL.FRONT1' ignoring case.
SELECT id, username, full_name, role, is_active
FROM staff
WHERE lower(username) = lower('TILL.FRONT1')
ORDER BY id
LIMIT 1
