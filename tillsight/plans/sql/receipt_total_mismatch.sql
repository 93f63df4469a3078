-- Receipts whose header totals disagree with their arithmetic or with their lines.
WITH r AS (SELECT DISTINCT * FROM receipts),
     l AS (SELECT sale_id, sum(total_price) AS lines_total, count(*) AS line_count
           FROM (SELECT DISTINCT id, sale_id, total_price FROM receipt_lines) x GROUP BY sale_id),
     j AS (SELECT r.id, r.status, r.subtotal, r.discount, r.tax, r.total_amount,
                  CAST(r.subtotal - r.discount + r.tax AS DECIMAL(22,2)) AS expected_total,
                  CAST(coalesce(l.lines_total, 0) AS DECIMAL(22,2)) AS lines_total,
                  coalesce(l.line_count, 0) AS line_count
           FROM r LEFT JOIN l ON l.sale_id = r.id)
SELECT *, total_amount <> expected_total AS header_bad, subtotal <> lines_total AS lines_bad
FROM j WHERE total_amount <> expected_total OR subtotal <> lines_total
