-- uses: current_tiles
, zooms AS (SELECT * FROM range(9, 14) z(zoom)),
rows AS (SELECT * FROM typed WHERE quadkey IS NOT NULL AND year BETWEEN 2019 AND 2024),
rolled AS (
    SELECT CAST(z.zoom AS INT) AS zoom, substr(r.quadkey, 1, z.zoom) AS quadkey, year, d_type,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(tests, 0) END) AS sd,
        sum(CASE WHEN avg_u_kbps IS NOT NULL THEN avg_u_kbps * coalesce(tests, 0) END) AS su,
        sum(CASE WHEN avg_lat_ms IS NOT NULL THEN avg_lat_ms * coalesce(tests, 0) END) AS sl,
        sum(coalesce(tests, 0)) AS t,
        sum(coalesce(devices, 0)) AS dv
    FROM rows r, zooms z GROUP BY ALL
),
pop AS (
    SELECT CAST(z.zoom AS INT) AS zoom, substr(p.quadkey, 1, z.zoom) AS quadkey, sum(pop_2020) AS pop_2020
    FROM pop_tiles p, zooms z WHERE pop_2020 IS NOT NULL GROUP BY ALL
)
SELECT r.zoom, r.quadkey, year, d_type,
    coalesce(sd, 0) / nullif(t, 0) AS avg_d_kbps,
    coalesce(su, 0) / nullif(t, 0) AS avg_u_kbps,
    coalesce(sl, 0) / nullif(t, 0) AS avg_lat_ms,
    CAST(t AS BIGINT) AS tests, CAST(dv AS BIGINT) AS devices, p.pop_2020
FROM rolled r LEFT JOIN pop p ON p.zoom = r.zoom AND p.quadkey = r.quadkey
