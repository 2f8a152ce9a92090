, arrived AS (
    SELECT invoice_id, customer_id, country, invoice_ts, CAST(CAST(quantity AS DOUBLE) * price AS DECIMAL(28,6)) AS revenue,
           CAST(min(arrived_at) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM bronze_tagged WHERE first_rule IS NULL AND quantity BETWEEN -10000 AND 10000 AND description IS NOT NULL
    GROUP BY invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country
), days AS (
    SELECT invoice_id, day, count(*) AS lines FROM arrived GROUP BY ALL
), states AS (
    SELECT d.invoice_id, d.day, d.lines, sum(a.revenue) AS revenue,
           first(a.invoice_ts ORDER BY a.invoice_ts ASC NULLS LAST, a.customer_id, a.country) AS invoice_date,
           first(a.country ORDER BY a.invoice_ts ASC NULLS LAST, a.customer_id, a.country) AS country
    FROM days d JOIN arrived a ON a.invoice_id = d.invoice_id AND a.day <= d.day GROUP BY ALL
), changes AS (
    SELECT *, lag(day) OVER w AS old_day, lag(invoice_date) OVER w AS old_date, lag(country) OVER w AS old_country,
           lag(revenue) OVER w AS old_revenue
    FROM states WINDOW w AS (PARTITION BY invoice_id ORDER BY day)
)
SELECT day AS arrival_day, invoice_id, lines AS late_lines, old_date AS old_invoice_date, invoice_date AS new_invoice_date,
       old_country, country AS new_country, CAST(old_revenue AS DOUBLE) AS old_revenue, CAST(revenue AS DOUBLE) AS new_revenue
FROM changes
WHERE old_day IS NOT NULL AND (old_date IS DISTINCT FROM invoice_date OR old_country IS DISTINCT FROM country
                               OR abs(revenue - old_revenue) >= 0.005)
