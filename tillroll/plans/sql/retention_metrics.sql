SELECT count(*) AS total_customers, count(*) FILTER (WHERE frequency = 1) AS one_time,
       count(*) FILTER (WHERE frequency > 1) AS repeat,
       round(CAST(count(*) FILTER (WHERE frequency > 1) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) * 100, 2)
           AS repeat_percent,
       avg(frequency) AS avg_orders, avg(total_revenue) AS avg_revenue
FROM customer_metrics
