SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_id) AS orders,
       CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue, avg(revenue) AS avg_line_revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sales GROUP BY country ORDER BY revenue DESC, country LIMIT 15
