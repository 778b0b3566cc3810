WITH s AS (SELECT DISTINCT country AS name FROM speed_summary),
b AS (SELECT DISTINCT name_en AS name FROM boundaries WHERE name_en IS NOT NULL),
one AS (
    SELECT name, 'summary_only' AS side FROM s WHERE name NOT IN (SELECT name FROM b)
    UNION ALL
    SELECT name, 'boundary_only' AS side FROM b WHERE name NOT IN (SELECT name FROM s)
)
SELECT o.name, o.side,
    coalesce((SELECT list_sort(list(DISTINCT x.name)) FROM (
        SELECT name FROM b WHERE o.side = 'summary_only'
        UNION ALL
        SELECT name FROM s WHERE o.side = 'boundary_only'
    ) x WHERE lower(trim(x.name)) = lower(trim(o.name))), []::VARCHAR[]) AS near_matches
FROM one o
