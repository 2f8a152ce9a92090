SELECT stock_code, description, total_quantity, popularity_rank FROM popularity
