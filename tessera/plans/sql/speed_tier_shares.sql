-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
SELECT country, year, d_type,
    sum(CASE WHEN avg_d_kbps >= 25000 THEN tests ELSE 0 END) / nullif(sum(tests), 0) AS share_tests_25,
    sum(CASE WHEN avg_d_kbps >= 25000 THEN coalesce(pop_2020, 0) ELSE 0 END) / nullif(sum(coalesce(pop_2020, 0)), 0) AS share_pop_25,
    sum(CASE WHEN avg_d_kbps >= 100000 THEN tests ELSE 0 END) / nullif(sum(tests), 0) AS share_tests_100,
    sum(CASE WHEN avg_d_kbps >= 100000 THEN coalesce(pop_2020, 0) ELSE 0 END) / nullif(sum(coalesce(pop_2020, 0)), 0) AS share_pop_100
FROM located GROUP BY ALL
