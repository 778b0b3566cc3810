SELECT country, avg_d_mbps, avg_d_mbps_w, k_tests, year, d_type FROM speed_summary
