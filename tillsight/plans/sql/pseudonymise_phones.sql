-- Payments with the phone number replaced by the SHA-256 of its canonical form.
WITH p AS (SELECT DISTINCT * FROM payments),
     d AS (SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM p),
     c AS (SELECT *, CASE WHEN length(digits) = 10 AND digits LIKE '0%' THEN '254' || substr(digits, 2)
                          WHEN length(digits) = 9 AND digits LIKE '7%' THEN '254' || digits
                          WHEN length(digits) = 12 AND (digits LIKE '2547%' OR digits LIKE '2541%') THEN digits
                     END AS phone
           FROM d)
SELECT id AS payment_id, sale_id, payment_method, amount, status, created_at, sha256(phone) AS phone_hash FROM c
