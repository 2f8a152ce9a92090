SELECT * FROM (VALUES
    ('monthly_revenue_trend', (SELECT count(*) FROM (SELECT DISTINCT year, month FROM sales WHERE invoice_ts IS NOT NULL))),
    ('top_customers', (SELECT least(10, count(*)) FROM (SELECT DISTINCT customer_id, country FROM sales))),
    ('top_products_by_revenue', (SELECT least(10, count(*)) FROM (SELECT DISTINCT stock_code, description FROM sales))),
    ('sales_by_country', (SELECT least(15, count(*)) FROM (SELECT DISTINCT country FROM sales))),
    ('return_rate_by_product', (SELECT least(15, count(*)) FROM (
        SELECT stock_code, description FROM gold GROUP BY stock_code, description
        HAVING coalesce(sum(quantity) FILTER (WHERE NOT is_return), 0) > 10)))
) AS t(report, rows_written)
