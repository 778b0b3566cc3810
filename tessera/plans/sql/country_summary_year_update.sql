-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte summary_agg_cte
SELECT *, true AS recomputed FROM built_summary WHERE year IN (2023, 2024) AND d_type = 'mobile'
UNION ALL
SELECT country, avg_d_mbps, avg_d_mbps_w, k_tests, year, d_type, false
FROM speed_summary WHERE NOT coalesce(year IN (2023, 2024) AND d_type = 'mobile', false)
