-- Payers by month of their first mobile-money payment, and those of them who paid in later months.
WITH d AS (SELECT DISTINCT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS n, date_trunc('month', created_at)::DATE AS month, amount
           FROM payments WHERE payment_method = 'mpesa' AND status = 'completed'),
     p AS (SELECT id, month, amount, CASE WHEN n SIMILAR TO '0.{9}' THEN '254' || substr(n, 2) WHEN n SIMILAR TO '7.{8}' THEN '254' || n
                                          WHEN n SIMILAR TO '254[17].{8}' THEN n END AS payer FROM d),
     f AS (SELECT payer, min(month) AS cohort_month FROM p WHERE payer IS NOT NULL GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, any_value(cohort_size) AS cohort_size,
       count(DISTINCT payer) AS payers, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS amount
FROM p JOIN f USING (payer) JOIN s USING (cohort_month) GROUP BY 1, 2
