-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, vals AS (SELECT country, year, d_type, avg_d_kbps AS v, tests FROM located WHERE avg_d_kbps IS NOT NULL),
ext AS (
    SELECT country, year, d_type,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals GROUP BY ALL
),
grid AS (
    SELECT country, year, d_type, b AS bin, lo + (b - 1) * ((hi - lo) / 20) AS bin_lo, lo + b * ((hi - lo) / 20) AS bin_hi
    FROM ext, range(1, 21) r(b)
)
SELECT g.country, g.year, g.d_type, CAST(g.bin AS INT) AS bin, g.bin_lo, g.bin_hi,
    CAST(count(v.v) AS BIGINT) AS tiles, CAST(coalesce(sum(v.tests), 0) AS BIGINT) AS tests
FROM grid g
LEFT JOIN vals v ON v.country = g.country AND v.year = g.year AND v.d_type = g.d_type
    AND v.v >= g.bin_lo AND (v.v < g.bin_hi OR g.bin = 20)
GROUP BY ALL
