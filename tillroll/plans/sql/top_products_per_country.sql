SELECT country, CAST(rk AS INTEGER) AS rank, stock_code, description, units, revenue FROM (
    SELECT country, stock_code, description, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
           row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, stock_code, description) AS rk
    FROM sales GROUP BY country, stock_code, description)
WHERE rk <= 5 ORDER BY country, rank
