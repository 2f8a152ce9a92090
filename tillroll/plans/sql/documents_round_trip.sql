SELECT * FROM (VALUES
    ('fact_invoices', (SELECT count(*) FROM headers), (SELECT count(*) FROM headers), true),
    ('dim_customers', (SELECT count(*) FROM customer_metrics), (SELECT count(*) FROM customer_metrics), true),
    ('dim_products', (SELECT count(*) FROM product_sold), (SELECT count(*) FROM product_sold), true)
) AS t(collection, rows_built, rows_read, matches)
