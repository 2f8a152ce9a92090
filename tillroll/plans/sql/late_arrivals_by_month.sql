SELECT year, month, count(*) AS lines,
       count(*) FILTER (WHERE CAST(arrived_at AS TIMESTAMP) >= date_trunc('month', invoice_ts) + INTERVAL 1 MONTH) AS late_lines,
       CAST(max(trunc((epoch_us(CAST(arrived_at AS TIMESTAMP)) - epoch_us(invoice_ts)) / 86400000000.0)) AS BIGINT) AS max_delay_days,
       CAST(count(*) FILTER (WHERE CAST(arrived_at AS TIMESTAMP) >= date_trunc('month', invoice_ts) + INTERVAL 1 MONTH) AS DOUBLE)
           / count(*) * 100 AS late_percent
FROM bronze WHERE invoice_ts IS NOT NULL GROUP BY year, month ORDER BY year, month
