-- uses: current_tiles tested_points_cte
SELECT quadkey, lon AS nw_lon, lat AS nw_lat,
    (CAST(('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS DOUBLE) + 0.5) / 8192 * 360 - 180 AS center_lon,
    degrees(atan(sinh(pi() * (1 - 2 * (CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) + 0.5) / 8192)))) AS center_lat
FROM pts
