-- Shared CTE: annual zoom-13 tiles of 2019-2024 with population (needs current_tiles).
, rolled AS (
    SELECT substr(quadkey, 1, 13) AS quadkey, year, d_type,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(tests, 0) END) AS sd,
        sum(CASE WHEN avg_u_kbps IS NOT NULL THEN avg_u_kbps * coalesce(tests, 0) END) AS su,
        sum(CASE WHEN avg_lat_ms IS NOT NULL THEN avg_lat_ms * coalesce(tests, 0) END) AS sl,
        sum(coalesce(tests, 0)) AS t,
        sum(coalesce(devices, 0)) AS dv
    FROM typed
    WHERE quadkey IS NOT NULL AND year BETWEEN 2019 AND 2024
    GROUP BY 1, 2, 3
),
annual AS (
    SELECT r.quadkey,
        coalesce(sd, 0) / nullif(t, 0) AS avg_d_kbps,
        coalesce(su, 0) / nullif(t, 0) AS avg_u_kbps,
        coalesce(sl, 0) / nullif(t, 0) AS avg_lat_ms,
        CAST(t AS BIGINT) AS tests,
        CAST(dv AS BIGINT) AS devices,
        p.pop_2020,
        year, d_type, 13 AS zoom
    FROM rolled r LEFT JOIN pop_tiles p ON r.quadkey = p.quadkey
)
