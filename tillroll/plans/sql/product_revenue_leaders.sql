SELECT stock_code, description, total_revenue, total_quantity_sold, popularity_rank
FROM products ORDER BY total_revenue DESC, stock_code, description LIMIT 10
