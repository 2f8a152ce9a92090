SELECT invoice_id, customer_id, country, invoice_date, year, month, hour, day_name, total_items, total_revenue
FROM headers
