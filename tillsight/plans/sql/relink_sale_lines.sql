-- Sale lines without a known product, and the products with the same barcode or else the same name.
WITH l AS (SELECT DISTINCT id, trim(barcode, E' \t\n\r\f\v') AS b, lower(trim(product_name, E' \t\n\r\f\v')) AS n FROM receipt_lines
           WHERE product_id IS NULL OR product_id NOT IN (SELECT id FROM products)),
     p AS (SELECT id, trim(barcode, E' \t\n\r\f\v') AS b, lower(trim(name, E' \t\n\r\f\v')) AS n FROM products),
     m AS (SELECT l.id, list(p.id) FILTER (p.b = l.b AND l.b <> '') AS bs, list(p.id) FILTER (p.n = l.n AND l.n <> '') AS ns
           FROM l LEFT JOIN p ON (p.b = l.b AND l.b <> '') OR (p.n = l.n AND l.n <> '') GROUP BY l.id)
SELECT id AS line_id, CASE WHEN len(bs) > 0 THEN 'barcode' WHEN len(ns) > 0 THEN 'name' END AS matched_by,
       CASE WHEN len(bs) > 0 THEN len(bs) ELSE coalesce(len(ns), 0) END AS candidates,
       CASE WHEN len(bs) > 0 THEN CASE WHEN len(bs) = 1 THEN bs[1] END WHEN len(ns) = 1 THEN ns[1] END AS product_id
FROM m
