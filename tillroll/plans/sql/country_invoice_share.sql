SELECT country, invoices, round(invoices * 100.0 / sum(invoices) OVER (), 2) AS percent FROM (
    SELECT country, count(*) AS invoices FROM headers GROUP BY country ORDER BY invoices DESC, country LIMIT 10)
ORDER BY invoices DESC, country
