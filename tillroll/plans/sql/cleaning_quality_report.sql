SELECT metric, count FROM (
    SELECT 1 AS pos, 'Bronze rows' AS metric, CAST(count(*) AS DOUBLE) AS count FROM bronze
    UNION ALL SELECT 2, 'Removed: no customer', CAST(count(*) FILTER (WHERE first_rule = 'no customer') AS DOUBLE) FROM bronze_tagged
    UNION ALL SELECT 3, 'Removed: cancelled', CAST(count(*) FILTER (WHERE first_rule = 'cancelled') AS DOUBLE) FROM bronze_tagged
    UNION ALL SELECT 4, 'Removed: price', CAST(count(*) FILTER (WHERE first_rule = 'price') AS DOUBLE) FROM bronze_tagged
    UNION ALL SELECT 5, 'Removed: duplicate', CAST(coalesce(sum(n - 1), 0) AS DOUBLE) FROM passing_groups
    UNION ALL SELECT 6, 'Removed: outlier', CAST(count(*) FILTER (WHERE kept_rule = 'outlier') AS DOUBLE) FROM passing_groups
    UNION ALL SELECT 7, 'Removed: no description', CAST(count(*) FILTER (WHERE kept_rule = 'no description') AS DOUBLE) FROM passing_groups
    UNION ALL SELECT 8, 'Silver rows', CAST(count(*) AS DOUBLE) FROM silver
    UNION ALL SELECT 9, 'Total removed', CAST((SELECT count(*) FROM bronze) - (SELECT count(*) FROM silver) AS DOUBLE)
    UNION ALL SELECT 10, 'Retention percent',
        round(CAST((SELECT count(*) FROM silver) AS DOUBLE) / nullif(CAST((SELECT count(*) FROM bronze) AS DOUBLE), 0) * 100, 2)
) ORDER BY pos
