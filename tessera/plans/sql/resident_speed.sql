-- uses: current_tiles
, zooms AS (SELECT * FROM range(9, 14) z(zoom)),
pyramid AS (
    SELECT z.zoom, substr(quadkey, 1, z.zoom) AS tile, year, d_type,
        coalesce(sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(tests, 0) END), 0)
            / nullif(sum(coalesce(tests, 0)), 0) AS speed
    FROM typed, zooms z WHERE quadkey IS NOT NULL GROUP BY ALL
),
px AS (
    SELECT pixel_id, lon, lat, pop,
        CAST(least(greatest(floor((lon + 180) / 360 * 8192), 0), 8191) AS BIGINT) AS x,
        CAST(least(greatest(floor((0.5 - ln((1 + sin(radians(lat))) / (1 - sin(radians(lat)))) / (4 * pi())) * 8192), 0), 8191) AS BIGINT) AS y
    FROM pop_pixels WHERE pop > 0 AND isfinite(pop) AND abs(lat) <= 85.05112878
),
-- The point-in-polygon fragment names its points by quadkey; here they are pixels.
pts AS (SELECT pixel_id AS quadkey, lon, lat FROM px)
-- uses-inline: pip_cte
, homes AS (
    SELECT b.name_en AS country, p.pixel_id, pop,
        array_to_string(list_transform(range(12, -1, -1), lambda i: ((x >> i) & 1) + 2 * ((y >> i) & 1)), '') AS home
    FROM px p JOIN assigned a ON a.quadkey = p.pixel_id JOIN boundaries b ON b.feature_id = a.feature_id
),
periods AS (SELECT DISTINCT year, d_type FROM pyramid),
found AS (
    SELECT h.country, h.pop, p.year, p.d_type, z13.speed AS own,
        coalesce(z13.speed, z12.speed, z11.speed, z10.speed, z9.speed) AS speed
    FROM homes h CROSS JOIN periods p
    LEFT JOIN pyramid z13 ON z13.tile = h.home AND z13.year = p.year AND z13.d_type = p.d_type
    LEFT JOIN pyramid z12 ON z12.tile = h.home[:12] AND z12.year = p.year AND z12.d_type = p.d_type
    LEFT JOIN pyramid z11 ON z11.tile = h.home[:11] AND z11.year = p.year AND z11.d_type = p.d_type
    LEFT JOIN pyramid z10 ON z10.tile = h.home[:10] AND z10.year = p.year AND z10.d_type = p.d_type
    LEFT JOIN pyramid z9 ON z9.tile = h.home[:9] AND z9.year = p.year AND z9.d_type = p.d_type
)
SELECT country, year, d_type, sum(pop) AS population,
    coalesce(sum(pop) FILTER (WHERE own IS NOT NULL), 0) / sum(pop) AS tested_share,
    coalesce(sum(pop) FILTER (WHERE speed IS NOT NULL), 0) / sum(pop) AS reached_share,
    sum(pop * speed) / sum(pop) FILTER (WHERE speed IS NOT NULL) / 1000 AS avg_d_mbps
FROM found GROUP BY ALL
