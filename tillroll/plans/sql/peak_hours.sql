SELECT hour, count(*) AS orders, CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue, avg(total_revenue) AS avg_invoice_value
FROM headers GROUP BY hour ORDER BY hour ASC NULLS LAST
