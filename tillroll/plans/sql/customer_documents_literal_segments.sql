SELECT * FROM customers_literal
