SELECT country, count(*) AS lines, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM bronze) * 100 AS percent
FROM bronze GROUP BY country ORDER BY lines DESC, country LIMIT 10
