-- Shared CTE: the weighting impact rows as impact (needs outer_rows).
, base AS (
    SELECT scope, year, d_type, country, avg_d_mbps, avg_d_mbps_w,
        abs(avg_d_mbps - avg_d_mbps_w) AS deviation,
        (avg_d_mbps_w - avg_d_mbps) / nullif(avg_d_mbps, 0) * 100 AS pct_diff
    FROM outer_rows
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY scope, year, d_type ORDER BY deviation DESC NULLS LAST, country) AS p FROM base
),
impact AS (
    SELECT scope, year, d_type, country, avg_d_mbps, avg_d_mbps_w, deviation, pct_diff, p <= 15 AS is_top,
        CASE WHEN p <= 15 AND pct_diff IS NOT NULL
             THEN country || ' (' || CAST(CAST(round_even(pct_diff, 0) AS BIGINT) AS VARCHAR) || '%)' END AS label
    FROM pos
)
