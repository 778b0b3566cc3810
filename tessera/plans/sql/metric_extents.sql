-- uses: slices_cte
SELECT scope, year, d_type,
    min(avg_d_mbps) AS min_mbps, max(avg_d_mbps) AS max_mbps,
    min(avg_d_mbps_w) AS min_mbps_w, max(avg_d_mbps_w) AS max_mbps_w,
    CASE WHEN max(avg_d_mbps) IS NULL THEN max(avg_d_mbps_w)
         WHEN max(avg_d_mbps_w) IS NULL THEN max(avg_d_mbps)
         ELSE greatest(max(avg_d_mbps), max(avg_d_mbps_w)) END AS max_both,
    count(*) AS countries
FROM matched GROUP BY ALL
