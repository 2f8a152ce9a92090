SELECT year, month, count(*) AS lines FROM bronze GROUP BY year, month
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
