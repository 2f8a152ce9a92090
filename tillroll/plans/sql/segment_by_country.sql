SELECT country, customer_segment, count(*) AS customers, CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue, avg(frequency) AS avg_frequency
FROM customers GROUP BY country, customer_segment ORDER BY country, customer_segment
