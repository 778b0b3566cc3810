-- Shared CTE: the country summary of the located tiles as built_summary (needs located).
, built_summary AS (
    SELECT country,
        round_even(coalesce(svt, 0) / nullif(st, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps,
        round_even(coalesce(svp, 0) / nullif(sp, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps_w,
        round_even(st / 1000 * 10, 0) / 10 AS k_tests,
        year, d_type
    FROM (
        SELECT country, year, d_type,
            sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * tests END) AS svt,
            sum(tests) AS st,
            sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(pop_2020, 0) END) AS svp,
            sum(coalesce(pop_2020, 0)) AS sp
        FROM located GROUP BY ALL
    )
)
