SELECT stock_code, list_sort(list(DISTINCT description)) AS descriptions, count(*) AS lines
FROM silver GROUP BY stock_code HAVING count(DISTINCT description) >= 2
