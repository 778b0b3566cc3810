-- uses: current_tiles annual_cte
, pts AS (
    SELECT quadkey,
        CAST(('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS DOUBLE) / 8192 * 360 - 180 AS lon,
        degrees(atan(sinh(pi() * (1 - 2 * CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) / 8192)))) AS lat
    FROM (SELECT quadkey FROM annual UNION SELECT quadkey FROM pop_tiles)
)
-- uses-inline: pip_cte
, pop_in AS (
    SELECT p.quadkey, s.feature_id, b.name_en AS country, p.pop_2020
    FROM pop_tiles p JOIN assigned s ON s.quadkey = p.quadkey JOIN boundaries b ON b.feature_id = s.feature_id
    WHERE p.pop_2020 IS NOT NULL
),
totals AS (SELECT country, sum(pop_2020) AS pop_total FROM pop_in GROUP BY country),
ann AS (
    SELECT a.quadkey, a.year, a.d_type, a.tests, s.feature_id, b.name_en AS country
    FROM annual a JOIN assigned s ON s.quadkey = a.quadkey JOIN boundaries b ON b.feature_id = s.feature_id
),
tested AS (
    SELECT a.country, a.year, a.d_type, sum(p.pop_2020) AS pop_tested
    FROM ann a JOIN pop_in p ON p.quadkey = a.quadkey AND p.feature_id = a.feature_id
    WHERE a.tests > 0
    GROUP BY ALL
),
present AS (SELECT DISTINCT country, year, d_type FROM ann)
SELECT r.country, r.year, r.d_type,
    coalesce(t.pop_tested, 0.0) AS pop_tested,
    coalesce(o.pop_total, 0.0) AS pop_total,
    coalesce(t.pop_tested, 0.0) / nullif(coalesce(o.pop_total, 0.0), 0) AS share
FROM present r
LEFT JOIN tested t ON t.country = r.country AND t.year = r.year AND t.d_type = r.d_type
LEFT JOIN totals o ON o.country = r.country
