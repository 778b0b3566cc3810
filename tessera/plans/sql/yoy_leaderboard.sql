-- uses: slices_cte
, long AS (
    SELECT scope, year, d_type, 'unweighted' AS metric, country, avg_d_mbps AS value FROM outer_rows
    UNION ALL
    SELECT scope, year, d_type, 'weighted' AS metric, country, avg_d_mbps_w AS value FROM outer_rows
),
ranked AS (
    SELECT l.*,
        CASE WHEN l.value IS NULL THEN NULL ELSE
            (SELECT count(*) FROM long o WHERE o.scope = l.scope AND o.year = l.year AND o.d_type = l.d_type
                AND o.metric = l.metric AND o.value > l.value)
            + ((SELECT count(*) FROM long o WHERE o.scope = l.scope AND o.year = l.year AND o.d_type = l.d_type
                AND o.metric = l.metric AND o.value = l.value) + 1) / 2.0
        END AS rank
    FROM long l
),
with_prev AS (
    SELECT r.*, CAST(coalesce(trunc(p.rank - r.rank), 0) AS INT) AS rank_change
    FROM ranked r LEFT JOIN ranked p ON p.scope = r.scope AND p.d_type = r.d_type AND p.metric = r.metric
        AND p.country = r.country AND p.year = r.year - 1
),
stats AS (
    SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi,
        row_number() OVER (PARTITION BY scope, year, d_type, metric ORDER BY value DESC NULLS LAST, country) AS pos
    FROM with_prev WINDOW w AS (PARTITION BY scope, year, d_type, metric)
),
shaded AS (
    SELECT *, CASE WHEN value IS NULL OR hi = lo THEN NULL ELSE least(floor(5 * (value - lo) / (hi - lo)), 4) END AS raw_shade
    FROM stats
)
SELECT s.scope, s.year, s.d_type, s.metric, s.country, s.value, s.rank, s.rank_change,
    CASE WHEN s.rank_change > 0 THEN '▲ ' || CAST(s.rank_change AS VARCHAR)
         WHEN s.rank_change < 0 THEN '▼ ' || CAST(abs(s.rank_change) AS VARCHAR)
         ELSE '➖' END AS direction,
    CAST(CASE WHEN s.pos > 11 THEN h.raw_shade ELSE s.raw_shade END AS INT) AS shade,
    s.value / nullif(s.hi, 0) * 100 AS share_of_max
FROM shaded s
LEFT JOIN shaded h ON h.scope = s.scope AND h.year = s.year AND h.d_type = s.d_type AND h.metric = s.metric AND h.pos = 11
