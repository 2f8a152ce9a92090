, requests AS (
    SELECT request_id, match_mode, regexp_replace(typed_text, '^\s+|\s+$', '', 'g') AS q
    FROM lookups WHERE target = 'invoice'
), resolved AS (
    SELECT request_id, CASE WHEN q <> '' THEN q END AS k FROM requests WHERE match_mode = 'exact'
    UNION ALL
    SELECT r.request_id, (SELECT min(f.invoice_id) FROM fact_invoices f
                          WHERE r.q <> '' AND contains(lower(f.invoice_id), lower(r.q))) AS k
    FROM requests r WHERE match_mode <> 'exact'
)
SELECT m.request_id, f.invoice_id, f.customer_id, f.invoice_date, f.total_items, f.total_revenue, f.line_items
FROM resolved m LEFT JOIN fact_invoices f ON f.invoice_id = m.k ORDER BY m.request_id
