-- uses: current_tiles tested_points_cte pip_cte
SELECT s.quadkey, CAST(count(*) AS INT) AS features,
    list_sort(list(s.feature_id)) AS feature_ids,
    list_sort(list(DISTINCT b.name_en)) AS names
FROM assigned s JOIN boundaries b ON b.feature_id = s.feature_id
GROUP BY s.quadkey
HAVING count(*) >= 2
