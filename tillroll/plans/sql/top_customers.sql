SELECT customer_id, country, count(DISTINCT invoice_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS spend, avg(revenue) AS avg_line_revenue, max(invoice_ts) AS last_purchase
FROM sales GROUP BY customer_id, country ORDER BY spend DESC, customer_id, country LIMIT 10
