SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country, year, month, first_rule AS rule FROM bronze_tagged WHERE first_rule IS NOT NULL
UNION ALL
SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country, year, month, 'duplicate' AS rule FROM passing_groups, range(CAST(n - 1 AS BIGINT)) AS copies(i) WHERE n > 1
UNION ALL
SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country, year, month, kept_rule AS rule FROM passing_groups WHERE kept_rule IS NOT NULL
