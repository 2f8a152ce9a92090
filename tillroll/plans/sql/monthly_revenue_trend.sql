SELECT year, month, month_name, count(DISTINCT invoice_id) AS orders, CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       avg(revenue) AS avg_line_revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY year, month, month_name ORDER BY year, month
