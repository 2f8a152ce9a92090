SELECT "column", nulls FROM (
SELECT 0 AS pos, 'invoice_id' AS "column", count(*) FILTER (WHERE invoice_id IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 1 AS pos, 'stock_code' AS "column", count(*) FILTER (WHERE stock_code IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 2 AS pos, 'description' AS "column", count(*) FILTER (WHERE description IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 3 AS pos, 'quantity' AS "column", count(*) FILTER (WHERE quantity IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 4 AS pos, 'invoice_ts' AS "column", count(*) FILTER (WHERE invoice_ts IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 5 AS pos, 'price' AS "column", count(*) FILTER (WHERE price IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 6 AS pos, 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 7 AS pos, 'country' AS "column", count(*) FILTER (WHERE country IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 8 AS pos, 'year' AS "column", count(*) FILTER (WHERE year IS NULL) AS nulls FROM bronze
    UNION ALL SELECT 9 AS pos, 'month' AS "column", count(*) FILTER (WHERE month IS NULL) AS nulls FROM bronze
) WHERE nulls > 0 ORDER BY pos
