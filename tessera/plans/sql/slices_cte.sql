-- Shared CTE: features f, feature scopes fs, eligible rows elig, matched (inner join, first feature) and outer_rows (outer join, first feature).
WITH f AS (
    SELECT feature_id, name_en AS country, region_wb AS region, pop_est FROM boundaries
),
fs AS (
    SELECT feature_id, country, region, pop_est, 'World' AS scope FROM f
    UNION ALL
    SELECT feature_id, country, region, pop_est, region AS scope FROM f WHERE region IS NOT NULL
),
elig AS (SELECT * FROM speed_summary WHERE k_tests >= 1),
matched AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT e.*, fs.feature_id, fs.pop_est, fs.scope,
            row_number() OVER (PARTITION BY fs.scope, e.year, e.d_type, e.country ORDER BY fs.feature_id) AS rn
        FROM elig e JOIN fs ON e.country = fs.country
    ) WHERE rn = 1
),
outer_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT x.*, row_number() OVER (PARTITION BY scope, year, d_type, country ORDER BY feature_id NULLS LAST) AS rn
        FROM (
            SELECT e.*, f.feature_id, f.pop_est, 'World' AS scope FROM elig e LEFT JOIN f ON e.country = f.country
            UNION ALL
            SELECT e.*, f.feature_id, f.pop_est, f.region AS scope
            FROM elig e JOIN f ON e.country = f.country WHERE f.region IS NOT NULL
        ) x
    ) WHERE rn = 1
)
