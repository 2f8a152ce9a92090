, items AS (
    SELECT DISTINCT invoice_id, stock_code FROM sales
), held AS (
    SELECT stock_code, count(*) AS n FROM items GROUP BY stock_code
), pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, count(*) AS together
    FROM items a JOIN items b USING (invoice_id) WHERE a.stock_code <> b.stock_code
    GROUP BY ALL HAVING count(*) >= 10
), ranked AS (
    SELECT p.*, p.together / h.n AS confidence,
           CAST(p.together AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM items) / (CAST(h.n AS DOUBLE) * o.n) AS lift,
           CAST(row_number() OVER (PARTITION BY p.stock_code
                                   ORDER BY p.together / o.n DESC, p.other_code) AS INTEGER) AS rank
    FROM pairs p JOIN held h ON h.stock_code = p.stock_code JOIN held o ON o.stock_code = p.other_code
)
SELECT stock_code, rank, other_code, together, confidence, lift FROM ranked WHERE rank <= 5
