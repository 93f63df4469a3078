-- Completed, cancelled and refunded receipts per cashier, 2026-06-01 to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT id, cashier_id, status, total_amount FROM receipts
           WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00'),
     g AS (SELECT cashier_id,
                  count(*) FILTER (WHERE status = 'completed') AS completed,
                  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
                  count(*) FILTER (WHERE status = 'refunded') AS refunded,
                  CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(22,2)) AS completed_amount,
                  CAST(coalesce(sum(total_amount) FILTER (WHERE status IN ('cancelled', 'refunded')), 0) AS DECIMAL(22,2)) AS voided_amount
           FROM r GROUP BY cashier_id)
SELECT g.cashier_id, u.username, completed, cancelled, refunded, completed_amount, voided_amount,
       CASE WHEN completed_amount + voided_amount > 0
            THEN round(CAST(voided_amount AS DOUBLE) / CAST(completed_amount + voided_amount AS DOUBLE), 4) END AS voided_share
FROM g LEFT JOIN staff u ON u.id = g.cashier_id
