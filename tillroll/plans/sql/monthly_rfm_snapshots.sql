, dated AS (
    SELECT *, year * 12 + month - 1 AS m FROM sales WHERE invoice_ts IS NOT NULL
), snapshots AS (
    SELECT DISTINCT m AS s FROM dated
), per_customer AS (
    SELECT sn.s, d.customer_id, count(DISTINCT d.invoice_id) AS frequency, CAST(sum(CAST(d.revenue AS DECIMAL(18,6))) AS DOUBLE) AS monetary,
           max(d.invoice_ts) AS last_ts
    FROM snapshots sn JOIN dated d ON d.m <= sn.s GROUP BY sn.s, d.customer_id
), refs AS (
    SELECT sn.s, max(d.invoice_ts) AS ref FROM snapshots sn JOIN dated d ON d.m <= sn.s GROUP BY sn.s
), scored AS (
    SELECT p.*, CAST(date_diff('day', CAST(p.last_ts AS DATE), CAST(r.ref AS DATE)) AS INTEGER) AS recency_days
    FROM per_customer p JOIN refs r USING (s)
), tiles AS (
    SELECT *, ntile(5) OVER (PARTITION BY s ORDER BY recency_days ASC NULLS LAST, customer_id) AS r_tile,
              ntile(5) OVER (PARTITION BY s ORDER BY frequency DESC, customer_id) AS f_tile,
              ntile(5) OVER (PARTITION BY s ORDER BY monetary DESC, customer_id) AS m_tile
    FROM scored
)
SELECT CAST(s // 12 AS INTEGER) AS snapshot_year, CAST(s % 12 + 1 AS INTEGER) AS snapshot_month, customer_id,
       frequency, monetary, recency_days,
       CAST(((6 - r_tile) + (6 - f_tile) + (6 - m_tile)) // 3 AS INTEGER) AS rfm_score,
       CASE WHEN ((6 - r_tile) + (6 - f_tile) + (6 - m_tile)) // 3 >= 4 THEN 'High Value'
            WHEN ((6 - r_tile) + (6 - f_tile) + (6 - m_tile)) // 3 >= 3 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM tiles
