SELECT f.country, f.year,
    f.avg_d_mbps - m.avg_d_mbps AS gap_mbps,
    f.avg_d_mbps_w - m.avg_d_mbps_w AS gap_mbps_w,
    f.avg_d_mbps / nullif(m.avg_d_mbps, 0) AS ratio
FROM speed_summary f JOIN speed_summary m ON f.country = m.country AND f.year = m.year
WHERE f.d_type = 'fixed' AND m.d_type = 'mobile'
