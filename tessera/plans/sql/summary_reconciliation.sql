-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte summary_agg_cte
SELECT coalesce(b.country, p.country) AS country, coalesce(b.year, p.year) AS year, coalesce(b.d_type, p.d_type) AS d_type,
    b.country IS NOT NULL AS in_built, p.country IS NOT NULL AS in_published,
    b.avg_d_mbps AS built_mbps, p.avg_d_mbps AS published_mbps,
    b.avg_d_mbps_w AS built_mbps_w, p.avg_d_mbps_w AS published_mbps_w,
    b.k_tests AS built_k_tests, p.k_tests AS published_k_tests,
    b.avg_d_mbps - p.avg_d_mbps AS diff_mbps
FROM built_summary b
FULL OUTER JOIN speed_summary p ON b.country = p.country AND b.year = p.year AND b.d_type = p.d_type
