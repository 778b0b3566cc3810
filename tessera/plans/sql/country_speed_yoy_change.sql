SELECT c.country, c.year, c.d_type,
    c.avg_d_mbps, p.avg_d_mbps AS prev_mbps, (c.avg_d_mbps - p.avg_d_mbps) / nullif(p.avg_d_mbps, 0) * 100 AS change_pct,
    c.avg_d_mbps_w, p.avg_d_mbps_w AS prev_mbps_w, (c.avg_d_mbps_w - p.avg_d_mbps_w) / nullif(p.avg_d_mbps_w, 0) * 100 AS change_pct_w
FROM speed_summary c
LEFT JOIN speed_summary p ON p.country = c.country AND p.d_type = c.d_type AND p.year = c.year - 1
