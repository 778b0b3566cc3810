SELECT country,
    CASE WHEN k_tests < 1 THEN NULL ELSE avg_d_mbps END AS avg_d_mbps,
    CASE WHEN k_tests < 1 THEN NULL ELSE avg_d_mbps_w END AS avg_d_mbps_w,
    k_tests, year, d_type
FROM speed_summary
