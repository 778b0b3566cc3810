-- uses: current_tiles annual_cte
SELECT c.quadkey, c.d_type, c.year, c.avg_d_kbps, p.avg_d_kbps AS prev_kbps,
    (c.avg_d_kbps - p.avg_d_kbps) / nullif(p.avg_d_kbps, 0) * 100 AS change_pct,
    c.tests, p.tests AS prev_tests, c.tests - p.tests AS tests_change
FROM annual c JOIN annual p ON c.quadkey = p.quadkey AND c.d_type = p.d_type AND c.year = p.year + 1
