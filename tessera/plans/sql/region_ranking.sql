-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, regions AS (
    SELECT region, year, d_type,
        round_even(coalesce(svt, 0) / nullif(st, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps,
        round_even(coalesce(svp, 0) / nullif(sp, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps_w,
        round_even(st / 1000 * 10, 0) / 10 AS k_tests
    FROM (
        SELECT region, year, d_type,
            sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * tests END) AS svt,
            sum(tests) AS st,
            sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(pop_2020, 0) END) AS svp,
            sum(coalesce(pop_2020, 0)) AS sp
        FROM located WHERE region IS NOT NULL GROUP BY ALL
    )
),
r1 AS (SELECT *, row_number() OVER (PARTITION BY year, d_type ORDER BY avg_d_mbps DESC NULLS LAST, region) AS rank_mbps FROM regions),
r2 AS (SELECT *, row_number() OVER (PARTITION BY year, d_type ORDER BY avg_d_mbps_w DESC NULLS LAST, rank_mbps) AS rank_mbps_w FROM r1)
SELECT year, d_type, region, CAST(rank_mbps AS INT) AS rank_mbps, avg_d_mbps, CAST(rank_mbps_w AS INT) AS rank_mbps_w,
    avg_d_mbps_w, CAST(rank_mbps_w - rank_mbps AS INT) AS rank_shift, k_tests
FROM r2
