SELECT year, month, count(*) AS invoices, CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue
FROM headers WHERE year IS NOT NULL GROUP BY year, month ORDER BY year, month
