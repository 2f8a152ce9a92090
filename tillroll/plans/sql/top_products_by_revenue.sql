SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       avg(price) AS avg_price, count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries
FROM sales GROUP BY stock_code, description ORDER BY revenue DESC, stock_code, description LIMIT 10
