-- uses: slices_cte decile_cte
, cls AS (
    SELECT r.*, bu.breaks AS bu, bw.breaks AS bw
    FROM drows r
    JOIN dbrk bu ON bu.scope = r.scope AND bu.year = r.year AND bu.d_type = r.d_type AND bu.metric = 'unweighted'
    JOIN dbrk bw ON bw.scope = r.scope AND bw.year = r.year AND bw.d_type = r.d_type AND bw.metric = 'weighted'
)
SELECT scope, year, d_type, feature_id, country,
    avg_d_mbps,
    CAST(CASE WHEN avg_d_mbps IS NULL OR len(bu) < 2 OR avg_d_mbps > bu[len(bu)] THEN NULL
         ELSE greatest(len(list_filter(bu, lambda x: x < avg_d_mbps)), 1) - 1 END AS INT) AS class_mbps,
    avg_d_mbps_w,
    CAST(CASE WHEN avg_d_mbps_w IS NULL OR len(bw) < 2 OR avg_d_mbps_w > bw[len(bw)] THEN NULL
         ELSE greatest(len(list_filter(bw, lambda x: x < avg_d_mbps_w)), 1) - 1 END AS INT) AS class_mbps_w
FROM cls
