SELECT country, lines, percent FROM (
    SELECT rk AS pos, country, lines, percent FROM (
        SELECT country, count(*) AS lines, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM bronze) * 100 AS percent,
               row_number() OVER (ORDER BY count(*) DESC, country) AS rk
        FROM bronze GROUP BY country) WHERE rk <= 5
    UNION ALL
    SELECT 6, 'Others', sum(lines), sum(percent) FROM (
        SELECT country, count(*) AS lines, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM bronze) * 100 AS percent,
               row_number() OVER (ORDER BY count(*) DESC, country) AS rk
        FROM bronze GROUP BY country) WHERE rk BETWEEN 6 AND 10 HAVING count(*) > 0
) ORDER BY pos
