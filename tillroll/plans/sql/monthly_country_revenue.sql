SELECT year, month, country, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue
FROM headers WHERE year IS NOT NULL GROUP BY year, month, country ORDER BY year, month, revenue DESC, country
