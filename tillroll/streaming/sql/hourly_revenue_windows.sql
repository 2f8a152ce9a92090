SELECT date_trunc('hour', invoice_ts) AS window_start, date_trunc('hour', invoice_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, count(DISTINCT invoice_id) AS invoices, CAST(sum(CAST(CAST(quantity AS DOUBLE) * price AS DECIMAL(18,6))) AS DOUBLE) AS revenue
FROM silver WHERE invoice_ts IS NOT NULL GROUP BY 1, 2 ORDER BY window_start
