-- Opening cash plus completed cash payments of the shift's cashier inside the shift, at 2026-06-30 12:00 UTC.
WITH s AS (SELECT id AS shift_id, cashier_id, opened_at,
                  coalesce(closed_at, TIMESTAMPTZ '2026-06-30 12:00:00+00') AS shift_end, opening_cash, closing_cash
           FROM cashier_shifts WHERE opened_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     r AS (SELECT DISTINCT id, cashier_id FROM receipts),
     p AS (SELECT DISTINCT id, sale_id, amount, created_at FROM payments
           WHERE payment_method = 'cash' AND status = 'completed'),
     c AS (SELECT p.amount, p.created_at, r.cashier_id FROM p JOIN r ON r.id = p.sale_id),
     t AS (SELECT s.*, CAST(coalesce((SELECT sum(c.amount) FROM c WHERE c.cashier_id = s.cashier_id
                                      AND c.created_at >= s.opened_at AND c.created_at < s.shift_end), 0)
                        AS DECIMAL(22,2)) AS cash_taken
           FROM s)
SELECT shift_id, cashier_id, opened_at, shift_end, opening_cash, cash_taken,
       CAST(opening_cash + cash_taken AS DECIMAL(22,2)) AS expected_cash, closing_cash,
       CAST(closing_cash - (opening_cash + cash_taken) AS DECIMAL(22,2)) AS difference
FROM t
