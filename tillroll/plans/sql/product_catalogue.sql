, plain AS (
    SELECT stock_code, upper(replace(trim(regexp_replace(stock_code, '[ \t\n\r\x{00A0}]+', ' ', 'g')), 'ß', 'ss')) AS product_code,
           nullif(upper(replace(trim(regexp_replace(description, '[ \t\n\r\x{00A0}]+', ' ', 'g')), 'ß', 'ss')), '') AS name
    FROM silver
), names AS (
    SELECT product_code, name, row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, length(name) DESC, name) AS place
    FROM plain WHERE name IS NOT NULL GROUP BY product_code, name
), coded AS (
    SELECT product_code, list_sort(list(DISTINCT stock_code)) AS stock_codes, count(*) AS lines FROM plain GROUP BY product_code
)
SELECT p.product_code, p.stock_codes, max(n.name) FILTER (n.place = 1) AS name,
       coalesce(list(n.name ORDER BY n.name) FILTER (n.place > 1), []) AS other_names, p.lines
FROM coded p LEFT JOIN names n USING (product_code) GROUP BY p.product_code, p.stock_codes, p.lines
