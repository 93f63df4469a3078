-- Lines of completed receipts with their share of the receipt's total, to the cent.
WITH r AS (SELECT DISTINCT id, cashier_id, created_at::DATE AS sale_date, (total_amount * 100)::HUGEINT AS total FROM receipts WHERE status = 'completed'),
     l AS (SELECT DISTINCT id, sale_id, product_id, quantity, (total_price * 100)::HUGEINT AS price FROM receipt_lines),
     s AS (SELECT sale_id, sum(price)::HUGEINT AS whole, count(*) AS n FROM l GROUP BY 1),
     w AS (SELECT l.*, r.total, r.sale_date, r.cashier_id, CASE WHEN whole = 0 THEN 1 ELSE price END AS part,
                  CASE WHEN whole = 0 THEN n ELSE whole END AS parts
           FROM l JOIN s USING (sale_id) JOIN r ON r.id = l.sale_id),
     f AS (SELECT *, total * part // parts AS down, total * part % parts AS lost FROM w),
     k AS (SELECT *, total - sum(down) OVER (PARTITION BY sale_id) AS missing,
                  row_number() OVER (PARTITION BY sale_id ORDER BY lost DESC, id) AS rank FROM f)
SELECT sale_id, id AS line_id, sale_date, cashier_id, product_id, quantity,
       ((down + CASE WHEN rank <= missing THEN 1 ELSE 0 END)::DECIMAL(22, 2) / 100)::DECIMAL(22, 2) AS net_amount FROM k
UNION ALL SELECT id, NULL, sale_date, cashier_id, NULL, NULL, (total::DECIMAL(22, 2) / 100)::DECIMAL(22, 2) FROM r
WHERE id NOT IN (SELECT sale_id FROM l)
