-- Shared DuckDB definitions of every layer, over the raw tables registered as
-- views invoice_lines, countries and lookups.  Each query file is one SELECT
-- appended to this WITH list.
WITH bronze AS (
    SELECT invoice AS invoice_id, stock_code, description, quantity,
           CAST(try_strptime(invoice_date, '%m/%d/%y %H:%M') AS TIMESTAMP) AS invoice_ts,
           price, customer_id, country,
           CAST(year(try_strptime(invoice_date, '%m/%d/%y %H:%M')) AS INTEGER) AS year,
           CAST(month(try_strptime(invoice_date, '%m/%d/%y %H:%M')) AS INTEGER) AS month,
           arrived_at, source_file
    FROM invoice_lines
),
bronze_tagged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no customer'
                   WHEN invoice_id IS NULL OR starts_with(invoice_id, 'C') THEN 'cancelled'
                   WHEN price IS NULL OR price <= 0 THEN 'price' END AS first_rule
    FROM bronze
),
passing_groups AS (
    SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country,
           year, month, count(*) AS n,
           CASE WHEN quantity IS NULL OR quantity < -10000 OR quantity > 10000 THEN 'outlier'
                WHEN description IS NULL THEN 'no description' END AS kept_rule
    FROM bronze_tagged WHERE first_rule IS NULL
    GROUP BY invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country, year, month
),
silver AS (
    SELECT invoice_id, stock_code, description, quantity, invoice_ts, price, customer_id, country,
           year, month, quantity < 0 AS is_return
    FROM passing_groups WHERE kept_rule IS NULL
),
popularity AS (
    SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(row_number() OVER (ORDER BY sum(quantity) DESC, stock_code, description) AS INTEGER)
               AS popularity_rank
    FROM silver WHERE quantity > 0 GROUP BY stock_code, description
),
features AS (
    SELECT s.*, CAST(s.quantity AS DOUBLE) * s.price AS revenue,
           CAST(hour(s.invoice_ts) AS INTEGER) AS hour,
           CAST(dayofweek(s.invoice_ts) + 1 AS INTEGER) AS day_of_week,
           dayname(s.invoice_ts) AS day_name, monthname(s.invoice_ts) AS month_name,
           count(*) OVER (PARTITION BY s.invoice_id) AS basket_size,
           CAST(sum(CAST(CAST(s.quantity AS DOUBLE) * s.price AS DECIMAL(18,6))) OVER (PARTITION BY s.customer_id) AS DOUBLE) AS customer_total_spend,
           abs(s.quantity) AS absolute_quantity,
           CASE WHEN s.is_return THEN 'Return' ELSE 'Sale' END AS transaction_type
    FROM silver s
),
gold AS (
    SELECT f.invoice_id, f.stock_code, f.description, f.quantity, f.invoice_ts, f.price, f.customer_id,
           f.country, f.year, f.month, f.is_return, f.revenue, f.hour, f.day_of_week, f.day_name,
           f.month_name, f.basket_size, f.customer_total_spend, p.popularity_rank, f.absolute_quantity,
           f.transaction_type
    FROM features f LEFT JOIN popularity p ON f.stock_code = p.stock_code AND f.description = p.description
),
gold_fan_out AS (
    SELECT f.invoice_id, f.stock_code, f.description, f.quantity, f.invoice_ts, f.price, f.customer_id,
           f.country, f.year, f.month, f.is_return, f.revenue, f.hour, f.day_of_week, f.day_name,
           f.month_name, f.basket_size, f.customer_total_spend, p.popularity_rank, f.absolute_quantity,
           f.transaction_type
    FROM features f LEFT JOIN popularity p ON f.stock_code = p.stock_code
),
header_first AS (
    SELECT * FROM (
        SELECT g.*, row_number() OVER (PARTITION BY invoice_id
                                       ORDER BY invoice_ts ASC NULLS LAST, customer_id, country) AS rn
        FROM gold g) WHERE rn = 1
),
header_totals AS (
    SELECT invoice_id, count(*) AS total_items, CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS total_revenue, bool_or(is_return) AS has_returns,
           list(struct_pack(stock_code := stock_code, description := description, quantity := quantity,
                            price := price, revenue := revenue, is_return := is_return)
                ORDER BY stock_code, description, quantity, price, revenue, is_return) AS line_items
    FROM gold GROUP BY invoice_id
),
fact_invoices AS (
    SELECT f.invoice_id, f.customer_id, f.country, f.invoice_ts AS invoice_date, f.year, f.month, f.hour,
           f.day_name, t.total_items, t.total_revenue, t.has_returns, t.line_items
    FROM header_first f JOIN header_totals t USING (invoice_id)
),
headers AS (
    SELECT invoice_id, customer_id, country, invoice_date, year, month, hour, day_name,
           total_items, total_revenue, has_returns
    FROM fact_invoices
),
sales AS (SELECT * FROM gold WHERE NOT is_return),
customer_first AS (
    SELECT customer_id, country FROM (
        SELECT customer_id, country,
               row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts ASC NULLS LAST, country) AS rn
        FROM sales) WHERE rn = 1
),
customer_metrics AS (
    SELECT a.customer_id, f.country, a.frequency, a.total_items_purchased, a.total_revenue,
           a.average_basket_value, a.average_basket_size, a.first_purchase_date, a.last_purchase_date,
           CAST(date_diff('day', CAST(a.last_purchase_date AS DATE),
                          CAST((SELECT max(invoice_ts) FROM sales) AS DATE)) AS INTEGER) AS recency_days,
           a.total_revenue AS monetary
    FROM (SELECT customer_id, count(DISTINCT invoice_id) AS frequency,
                 CAST(sum(quantity) AS BIGINT) AS total_items_purchased, CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS total_revenue,
                 avg(revenue) AS average_basket_value, avg(quantity) AS average_basket_size,
                 min(invoice_ts) AS first_purchase_date, max(invoice_ts) AS last_purchase_date
          FROM sales GROUP BY customer_id) a
    JOIN customer_first f USING (customer_id)
),
customer_tiles AS (
    SELECT *, ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, customer_id) AS r_tile,
              ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f_tile,
              ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS m_tile
    FROM customer_metrics
),
customers AS (
    SELECT customer_id, country, frequency, total_items_purchased, total_revenue, average_basket_value,
           average_basket_size, first_purchase_date, last_purchase_date, recency_days, monetary,
           CAST(((6 - r_tile) + (6 - f_tile) + (6 - m_tile)) // 3 AS INTEGER) AS rfm_score,
           CASE WHEN ((6 - r_tile) + (6 - f_tile) + (6 - m_tile)) // 3 >= 4 THEN 'High Value'
                WHEN ((6 - r_tile) + (6 - f_tile) + (6 - m_tile)) // 3 >= 3 THEN 'Medium Value'
                ELSE 'Low Value' END AS customer_segment
    FROM customer_tiles
),
customers_literal AS (
    SELECT customer_id, country, frequency, total_items_purchased, total_revenue, average_basket_value,
           average_basket_size, first_purchase_date, last_purchase_date, recency_days, monetary,
           CAST((r_tile + f_tile + m_tile) // 3 AS INTEGER) AS rfm_score,
           CASE WHEN (r_tile + f_tile + m_tile) // 3 >= 4 THEN 'High Value'
                WHEN (r_tile + f_tile + m_tile) // 3 >= 3 THEN 'Medium Value'
                ELSE 'Low Value' END AS customer_segment
    FROM customer_tiles
),
product_sold AS (
    SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(CAST(revenue AS DECIMAL(18,6))) AS DOUBLE) AS total_revenue, count(DISTINCT invoice_id) AS total_orders,
           avg(price) AS average_price, list_sort(list(DISTINCT country)) AS countries_sold
    FROM sales GROUP BY stock_code, description
),
product_returned AS (
    SELECT stock_code, CAST(sum(abs(quantity)) AS BIGINT) AS total_returns
    FROM gold WHERE is_return GROUP BY stock_code
),
products AS (
    SELECT s.stock_code, s.description, s.total_quantity_sold, s.total_revenue, s.total_orders,
           s.average_price, coalesce(r.total_returns, 0) AS total_returns,
           (CAST(coalesce(r.total_returns, 0) AS DOUBLE)
               / nullif(CAST(s.total_quantity_sold + coalesce(r.total_returns, 0) AS DOUBLE), 0)) * 100
               AS return_rate,
           s.countries_sold, CAST(len(s.countries_sold) AS INTEGER) AS country_count,
           CAST(row_number() OVER (ORDER BY s.total_quantity_sold DESC, s.stock_code, s.description) AS INTEGER)
               AS popularity_rank
    FROM product_sold s LEFT JOIN product_returned r USING (stock_code)
)
