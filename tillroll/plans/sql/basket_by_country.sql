SELECT country, avg(total_items) AS avg_items, avg(total_revenue) AS avg_value, count(*) AS orders
FROM headers GROUP BY country ORDER BY avg_value DESC, country LIMIT 10
