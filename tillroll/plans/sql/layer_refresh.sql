SELECT * FROM (VALUES
    ('bronze', (SELECT count(*) FROM bronze), (SELECT count(*) FROM bronze)),
    ('silver', (SELECT count(*) FROM silver), (SELECT count(*) FROM silver)),
    ('gold', (SELECT count(*) FROM gold), (SELECT count(*) FROM gold)),
    ('fact_invoices', (SELECT count(*) FROM headers), (SELECT count(*) FROM headers)),
    ('dim_customers', (SELECT count(*) FROM customer_metrics), (SELECT count(*) FROM customer_metrics)),
    ('dim_products', (SELECT count(*) FROM product_sold), (SELECT count(*) FROM product_sold))
) AS t(dataset, rows_expected, rows_stored)
