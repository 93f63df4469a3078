-- Mobile-money requests with the earliest confirmation of the same checkout id at or after them.
WITH p AS (SELECT DISTINCT * FROM payments WHERE payment_method = 'mpesa' AND mpesa_checkout_request_id IS NOT NULL),
     c AS (SELECT mpesa_checkout_request_id AS checkout_id, mpesa_receipt_number, completed_at FROM p
           WHERE completed_at IS NOT NULL AND mpesa_receipt_number IS NOT NULL),
     m AS (SELECT p.id AS payment_id, p.mpesa_checkout_request_id AS checkout_id, p.created_at,
                  arg_min(c.mpesa_receipt_number, c.completed_at) AS mpesa_receipt_number, min(c.completed_at) AS completed_at
           FROM p LEFT JOIN c ON c.checkout_id = p.mpesa_checkout_request_id AND c.completed_at >= p.created_at
           GROUP BY 1, 2, 3)
SELECT payment_id, checkout_id,
       CASE WHEN completed_at IS NULL THEN 'unconfirmed'
            WHEN completed_at <= created_at + INTERVAL 1 HOUR THEN 'matched' ELSE 'late' END AS status,
       mpesa_receipt_number,
       CAST(floor((epoch_us(completed_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM m
