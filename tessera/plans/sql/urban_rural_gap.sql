-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, classed AS (
    SELECT *,
        CASE WHEN coalesce(pop_2020, 0) / (
            6371.0088 * 6371.0088 * (2 * pi() / 8192) * (
                sin(radians(degrees(atan(sinh(pi() * (1 - 2 * CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) / 8192))))))
                - sin(radians(degrees(atan(sinh(pi() * (1 - 2 * (CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) + 1) / 8192))))))
            )
        ) >= 300 THEN 'urban' ELSE 'rural' END AS settlement
    FROM located
)
SELECT country, year, d_type, settlement, CAST(n AS BIGINT) AS tiles,
    round_even(coalesce(svt, 0) / nullif(st, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps,
    round_even(coalesce(svp, 0) / nullif(sp, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps_w,
    round_even(st / 1000 * 10, 0) / 10 AS k_tests
FROM (
    SELECT country, year, d_type, settlement,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * tests END) AS svt,
        sum(tests) AS st,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(pop_2020, 0) END) AS svp,
        sum(coalesce(pop_2020, 0)) AS sp,
        count(*) AS n
    FROM classed GROUP BY ALL
)
