-- uses: slices_cte map_cte
SELECT v.scope, v.year, v.d_type, v.metric, v.feature_id, v.country, v.value,
    CAST(CASE WHEN v.value IS NULL OR len(b.breaks) < 2 THEN NULL
         WHEN len(list_filter(b.breaks, lambda x: x < v.value)) >= len(b.breaks) THEN NULL
         ELSE greatest(len(list_filter(b.breaks, lambda x: x < v.value)), 1) END AS INT) AS class,
    CASE WHEN v.value IS NULL THEN 'No Data'
         ELSE regexp_replace(CAST(v.value AS VARCHAR), '\.0$', '') || ' Mbps' END AS label
FROM map_vals v JOIN map_brk b ON b.scope = v.scope AND b.year = v.year AND b.d_type = v.d_type AND b.metric = v.metric
