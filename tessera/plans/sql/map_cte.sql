-- Shared CTE: per-feature map values map_vals and nine-class breaks map_brk (needs fs, elig).
, periods AS (SELECT DISTINCT year, d_type FROM speed_summary),
metrics AS (SELECT * FROM (VALUES ('unweighted'), ('weighted')) m(metric)),
map_vals AS (
    SELECT fs.scope, p.year, p.d_type, m.metric, fs.feature_id, fs.country,
        CASE m.metric WHEN 'unweighted' THEN e.avg_d_mbps ELSE e.avg_d_mbps_w END AS value
    FROM fs
    CROSS JOIN periods p
    CROSS JOIN metrics m
    LEFT JOIN elig e ON e.country = fs.country AND e.year = p.year AND e.d_type = p.d_type
),
map_brk AS (
    SELECT scope, year, d_type, metric,
        coalesce(list_sort(list_distinct(list_transform(
            quantile_cont(value, [0, 0.1, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95, 1]),
            lambda q: round_even(q * 1000000, 0) / 1000000))), []::DOUBLE[]) AS breaks
    FROM map_vals GROUP BY ALL
)
