-- Canonical 12-digit phone numbers of payments that carry a phone.
WITH p AS (SELECT DISTINCT id, phone_number FROM payments WHERE phone_number IS NOT NULL),
     d AS (SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM p),
     c AS (SELECT id, CASE WHEN length(digits) = 10 AND digits LIKE '0%' THEN '254' || substr(digits, 2)
                           WHEN length(digits) = 9 AND digits LIKE '7%' THEN '254' || digits
                           WHEN length(digits) = 12 AND (digits LIKE '2547%' OR digits LIKE '2541%') THEN digits
                      END AS phone
           FROM d)
SELECT id AS payment_id, phone, phone IS NOT NULL AS valid FROM c
