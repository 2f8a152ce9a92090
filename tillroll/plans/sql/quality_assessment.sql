SELECT count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
       count(*) FILTER (WHERE starts_with(invoice_id, 'C')) AS cancelled,
       count(*) FILTER (WHERE price IS NULL OR price <= 0) AS invalid_price,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice_id, stock_code, description, quantity, invoice_ts,
                                                  price, customer_id, country FROM bronze)) AS surplus_duplicates
FROM bronze
