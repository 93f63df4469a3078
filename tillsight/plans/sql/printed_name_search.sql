-- First 30 active products by name that match each name printed on a receipt, as typed into the search box.
WITH t AS (SELECT DISTINCT trim(product_name, E' \t\n\r\f\v') AS term FROM receipt_lines),
     m AS (SELECT term, id, name, row_number() OVER (PARTITION BY term ORDER BY name, id) AS place
           FROM t JOIN products p ON is_active AND (lower(name) LIKE '%' || lower(term) || '%' OR lower(barcode) LIKE '%' || lower(term) || '%')
           WHERE term <> '')
SELECT term, place, id AS product_id, name FROM m WHERE place <= 30
