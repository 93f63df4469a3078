-- Sales report text for 2026-06-01 to 2026-06-30 12:00 UTC.
WITH r AS (SELECT DISTINCT * FROM receipts
           WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
             AND created_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00')
SELECT r.receipt_number, strftime(timezone('UTC', r.created_at), '%Y-%m-%d %H:%M:%S') AS sale_time,
       coalesce(replace(replace(replace(replace(replace(u.full_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                                '"', '&quot;'), '''', '&#039;'), '') AS cashier,
       'KES ' || format('{:,.2f}', r.total_amount) AS amount, r.status
FROM r LEFT JOIN staff u ON u.id = r.cashier_id
