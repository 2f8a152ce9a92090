SELECT customer_id, list_sort(list(DISTINCT country)) AS countries, count(DISTINCT invoice_id) AS invoices
FROM silver GROUP BY customer_id HAVING count(DISTINCT country) >= 2
