-- uses: slices_cte map_cte decile_cte
, pairs AS (
    SELECT 'map' AS kind, scope, year, d_type, metric, breaks, 1 AS base FROM map_brk
    UNION ALL
    SELECT 'decile' AS kind, scope, year, d_type, metric, breaks, 0 AS base FROM dbrk
),
edges AS (
    SELECT kind, scope, year, d_type, metric, base, breaks, generate_subscripts(breaks, 1) AS i FROM pairs
)
SELECT kind, scope, year, d_type, metric, CAST(i - 1 + base AS INT) AS class,
    breaks[i] AS lo, breaks[i + 1] AS hi,
    CASE kind
        WHEN 'map' THEN CAST(CAST(round_even(breaks[i], 0) AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(round_even(breaks[i + 1], 0) AS BIGINT) AS VARCHAR) || ' Mbps'
        ELSE CAST(CAST(round_even(breaks[i], 0) AS BIGINT) AS VARCHAR) || ' to ' || CAST(CAST(round_even(breaks[i + 1], 0) AS BIGINT) AS VARCHAR)
    END AS label
FROM edges WHERE i < len(breaks)
