SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold DESC, stock_code, description) AS INTEGER) AS rank,
       stock_code, description, total_quantity_sold
FROM products ORDER BY total_quantity_sold DESC, stock_code, description LIMIT 10
