SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country, year, month FROM bronze
