SELECT feature_id, name_en AS country, year, d_type, avg_d_mbps, avg_d_mbps_w, k_tests,
    CASE WHEN len(geometry) = 1 THEN 'Polygon' ELSE 'MultiPolygon' END AS geometry_type, geometry
FROM boundaries b LEFT JOIN speed_summary s ON s.country = b.name_en
