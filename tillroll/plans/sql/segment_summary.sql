SELECT customer_segment, count(*) AS customers, avg(total_revenue) AS avg_revenue,
       avg(frequency) AS avg_frequency, CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS total_revenue
FROM customers GROUP BY customer_segment ORDER BY total_revenue DESC, customer_segment
