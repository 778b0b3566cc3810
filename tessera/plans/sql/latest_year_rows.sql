SELECT country, avg_d_mbps, avg_d_mbps_w, k_tests, year, d_type FROM (
    SELECT *, max(year) OVER (PARTITION BY d_type) AS latest FROM speed_summary WHERE k_tests >= 1
) WHERE year = latest
