SELECT count(*) AS rows, CAST(10 AS INTEGER) AS columns, min(invoice_ts) AS earliest, max(invoice_ts) AS latest,
       count(*) FILTER (WHERE invoice_ts IS NULL) AS null_times,
       count(DISTINCT invoice_id) + max(CASE WHEN invoice_id IS NULL THEN 1 ELSE 0 END) AS invoices,
       count(DISTINCT stock_code) + max(CASE WHEN stock_code IS NULL THEN 1 ELSE 0 END) AS products,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM bronze
