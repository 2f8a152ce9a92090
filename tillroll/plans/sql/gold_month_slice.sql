SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country, year, month, is_return, revenue, hour, day_of_week, day_name, month_name, basket_size, customer_total_spend, popularity_rank, absolute_quantity, transaction_type FROM gold
WHERE (year, month) = (SELECT (year, month) FROM gold WHERE year IS NOT NULL ORDER BY year DESC, month DESC LIMIT 1)
