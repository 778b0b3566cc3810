-- Shared CTE: decile rows drows and breaks dbrk per slice and metric (needs fs).
, drows AS (
    SELECT fs.scope, s.year, s.d_type, fs.feature_id, fs.country,
        CASE WHEN s.k_tests < 1 THEN NULL ELSE s.avg_d_mbps END AS avg_d_mbps,
        CASE WHEN s.k_tests < 1 THEN NULL ELSE s.avg_d_mbps_w END AS avg_d_mbps_w
    FROM speed_summary s JOIN fs ON fs.country = s.country
),
dlong AS (
    SELECT scope, year, d_type, 'unweighted' AS metric, avg_d_mbps AS value FROM drows
    UNION ALL
    SELECT scope, year, d_type, 'weighted' AS metric, avg_d_mbps_w AS value FROM drows
),
dbrk AS (
    SELECT scope, year, d_type, metric,
        coalesce(list_sort(list_distinct(list_transform(
            quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]),
            lambda q: round_even(q * 1000000, 0) / 1000000))), []::DOUBLE[]) AS breaks
    FROM dlong GROUP BY ALL
)
