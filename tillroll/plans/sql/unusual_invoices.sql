, amounts AS (
    SELECT invoice_id, sum(CAST(price AS DECIMAL(18,8)) * quantity) AS amount FROM gold GROUP BY invoice_id
), dated AS (
    SELECT * FROM headers JOIN amounts USING (invoice_id) WHERE invoice_date IS NOT NULL
)
SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total_revenue, count(*) AS earlier_invoices,
       CAST(sum(e.amount) AS DOUBLE) / count(*) AS usual_revenue
FROM dated i JOIN dated e ON e.customer_id = i.customer_id AND e.invoice_date < i.invoice_date
GROUP BY i.invoice_id, i.customer_id, i.invoice_date, i.total_revenue, i.amount
HAVING count(*) >= 5 AND sum(e.amount) > 0 AND i.amount * count(*) > 5 * sum(e.amount)
