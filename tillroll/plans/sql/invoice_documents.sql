SELECT * FROM fact_invoices
