, active AS (
    SELECT DISTINCT customer_id, year * 12 + month - 1 AS m FROM sales WHERE invoice_ts IS NOT NULL
), firsts AS (
    SELECT customer_id, min(m) AS c FROM active GROUP BY customer_id
), sizes AS (
    SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c
)
SELECT CAST(f.c // 12 AS INTEGER) AS cohort_year, CAST(f.c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - f.c AS INTEGER) AS months_since, s.cohort_size, count(*) AS active_customers,
       count(*) * 100.0 / s.cohort_size AS retention_percent
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s ON s.c = f.c
GROUP BY f.c, a.m - f.c, s.cohort_size ORDER BY cohort_year, cohort_month, months_since
