-- uses: current_tiles
, rolled AS (
    SELECT substr(quadkey, 1, 13) AS quadkey, year, quarter, d_type,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(tests, 0) END) AS sd,
        sum(coalesce(tests, 0)) AS t
    FROM typed WHERE quadkey IS NOT NULL GROUP BY ALL
),
annual AS (
    SELECT r.quadkey, year, quarter, d_type, coalesce(sd, 0) / nullif(t, 0) AS avg_d_kbps, t AS tests, p.pop_2020
    FROM rolled r LEFT JOIN pop_tiles p ON r.quadkey = p.quadkey
),
pts AS (
    SELECT quadkey,
        CAST(('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS DOUBLE) / 8192 * 360 - 180 AS lon,
        degrees(atan(sinh(pi() * (1 - 2 * CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) / 8192)))) AS lat
    FROM (SELECT DISTINCT quadkey FROM annual)
)
-- uses-inline: pip_cte
, located AS (
    SELECT a.*, b.name_en AS country
    FROM annual a JOIN assigned s ON a.quadkey = s.quadkey JOIN boundaries b ON b.feature_id = s.feature_id
)
SELECT country, year, quarter, d_type,
    round_even(coalesce(svt, 0) / nullif(st, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps,
    round_even(coalesce(svp, 0) / nullif(sp, 0) / 1000 * 10, 0) / 10 AS avg_d_mbps_w,
    round_even(st / 1000 * 10, 0) / 10 AS k_tests
FROM (
    SELECT country, year, quarter, d_type,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * tests END) AS svt,
        sum(tests) AS st,
        sum(CASE WHEN avg_d_kbps IS NOT NULL THEN avg_d_kbps * coalesce(pop_2020, 0) END) AS svp,
        sum(coalesce(pop_2020, 0)) AS sp
    FROM located GROUP BY ALL
)
