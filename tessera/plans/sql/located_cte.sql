-- Shared CTE: annual tiles with every containing feature's name and region (needs annual, assigned).
, located AS (
    SELECT a.*, b.feature_id, b.name_en AS country, b.region_wb AS region
    FROM annual a
    JOIN assigned s ON a.quadkey = s.quadkey
    JOIN boundaries b ON b.feature_id = s.feature_id
)
