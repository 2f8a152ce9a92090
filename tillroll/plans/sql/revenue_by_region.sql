SELECT c.region, count(DISTINCT s.country) AS countries, count(DISTINCT s.customer_id) AS customers,
       count(DISTINCT s.invoice_id) AS orders, CAST(sum(CAST(s.revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units
FROM sales s LEFT JOIN countries c ON s.country = c.country
GROUP BY c.region ORDER BY revenue DESC, c.region ASC NULLS LAST
