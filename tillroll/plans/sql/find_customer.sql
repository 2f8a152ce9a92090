, requests AS (
    SELECT request_id, match_mode, regexp_replace(typed_text, '^\s+|\s+$', '', 'g') AS q
    FROM lookups WHERE target = 'customer'
), resolved AS (
    SELECT request_id, CASE WHEN regexp_full_match(q, '[0-9]+') THEN TRY_CAST(q AS BIGINT) END AS k
    FROM requests WHERE match_mode = 'exact'
    UNION ALL
    SELECT r.request_id, (SELECT min(c.customer_id) FROM customers c
                          WHERE r.q <> '' AND contains(lower(CAST(c.customer_id AS VARCHAR)), lower(r.q))) AS k
    FROM requests r WHERE match_mode <> 'exact'
)
SELECT m.request_id, c.customer_id, c.country, c.frequency, c.total_revenue, c.recency_days, c.customer_segment
FROM resolved m LEFT JOIN customers c ON c.customer_id = m.k ORDER BY m.request_id
