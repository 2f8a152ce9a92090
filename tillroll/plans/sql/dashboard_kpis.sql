SELECT count(*) AS total_orders, (SELECT count(*) FROM customer_metrics) AS active_customers,
       coalesce(round(CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE), 2), 0.0) AS total_revenue,
       coalesce(round(avg(total_revenue), 2), 0.0) AS avg_invoice_value
FROM headers
