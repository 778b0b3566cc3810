-- uses: current_tiles
, zooms AS (SELECT * FROM range(9, 14) z(zoom)),
rows AS (SELECT * FROM typed WHERE quadkey IS NOT NULL AND year BETWEEN 2019 AND 2024),
rolled AS (
    SELECT CAST(z.zoom AS INT) AS zoom, substr(r.quadkey, 1, z.zoom) AS quadkey, year, d_type,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(tests, 0) END) AS sd,
        sum(coalesce(tests, 0)) AS t
    FROM rows r, zooms z GROUP BY ALL
),
pop AS (
    SELECT CAST(z.zoom AS INT) AS zoom, substr(p.quadkey, 1, z.zoom) AS quadkey, sum(pop_2020) AS pop_2020
    FROM pop_tiles p, zooms z WHERE pop_2020 IS NOT NULL GROUP BY ALL
),
annual AS (
    SELECT r.zoom, r.quadkey, year, d_type, coalesce(sd, 0) / nullif(t, 0) AS avg_d_kbps, t AS tests, p.pop_2020
    FROM rolled r LEFT JOIN pop p ON p.zoom = r.zoom AND p.quadkey = r.quadkey
),
pts AS (
    SELECT quadkey,
        CAST(('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS DOUBLE) / pow(2, length(quadkey)) * 360 - 180 AS lon,
        degrees(atan(sinh(pi() * (1 - 2 * CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) / pow(2, length(quadkey)))))) AS lat
    FROM (SELECT DISTINCT quadkey FROM annual)
)
-- uses-inline: pip_cte
, located AS (
    SELECT a.*, b.name_en AS country
    FROM annual a JOIN assigned s ON a.quadkey = s.quadkey JOIN boundaries b ON b.feature_id = s.feature_id
)
SELECT zoom, country, year, d_type,
    round_even(coalesce(svt, 0) / nullif(st, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps,
    round_even(coalesce(svp, 0) / nullif(sp, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps_w,
    round_even(st / 1000 * 10, 0) / 10 AS k_tests
FROM (
    SELECT zoom, country, year, d_type,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * tests END) AS svt,
        sum(tests) AS st,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(pop_2020, 0) END) AS svp,
        sum(coalesce(pop_2020, 0)) AS sp
    FROM located GROUP BY ALL
)
