-- uses: current_tiles tested_points_cte pip_cte
SELECT t.quadkey, s.feature_id, b.name_en AS country
FROM tested t
LEFT JOIN assigned s ON t.quadkey = s.quadkey
LEFT JOIN boundaries b ON b.feature_id = s.feature_id
