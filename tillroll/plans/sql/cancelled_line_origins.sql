, cancelled AS (
    SELECT row_number() OVER () AS line, * FROM (
        SELECT DISTINCT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country
        FROM bronze WHERE starts_with(invoice_id, 'C'))
), origins AS (
    SELECT c.line, s.invoice_id, s.invoice_ts,
           row_number() OVER (PARTITION BY c.line ORDER BY s.invoice_ts DESC, s.invoice_id) AS rn
    FROM cancelled c JOIN silver s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
        AND s.invoice_ts <= c.invoice_ts AND s.quantity >= -c.quantity AND c.quantity < 0
)
SELECT c.invoice_id, c.stock_code, c.description, c.quantity, c.invoice_ts, c.price, c.customer_id, c.country,
       o.invoice_id AS purchase_invoice_id, o.invoice_ts AS purchase_ts,
       CAST(date_diff('day', CAST(o.invoice_ts AS DATE), CAST(c.invoice_ts AS DATE)) AS INTEGER) AS days_between
FROM cancelled c LEFT JOIN origins o ON o.line = c.line AND o.rn = 1
