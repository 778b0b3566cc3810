-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, l AS (
    SELECT country, quadkey, year, d_type, avg_d_kbps AS v, tests AS t, coalesce(pop_2020, 0) AS p FROM located
),
others AS (
    SELECT a.country, a.quadkey, a.year, a.d_type,
        sum(b.v * b.t) AS vt, sum(b.t) AS t, sum(b.v * b.p) AS vp, sum(b.p) AS p
    FROM (SELECT DISTINCT country, quadkey, year, d_type FROM l) a
    LEFT JOIN l b ON a.country = b.country AND a.year = b.year AND a.d_type = b.d_type AND a.quadkey <> b.quadkey
    GROUP BY ALL
),
whole AS (
    SELECT country, year, d_type, coalesce(sum(v * t), 0) AS vt, sum(t) AS t, coalesce(sum(v * p), 0) AS vp, sum(p) AS p FROM l GROUP BY ALL
),
own AS (SELECT country, quadkey, year, d_type, sum(t) AS t, sum(p) AS p FROM l GROUP BY ALL)
SELECT country, quadkey, year, d_type,
    own.t / nullif(whole.t, 0) AS tests_share, own.p / nullif(whole.p, 0) AS pop_share,
    whole.vt / nullif(whole.t, 0) / 1000 AS avg_d_mbps, coalesce(others.vt, 0) / nullif(others.t, 0) / 1000 AS avg_d_mbps_without,
    whole.vp / nullif(whole.p, 0) / 1000 AS avg_d_mbps_w, coalesce(others.vp, 0) / nullif(others.p, 0) / 1000 AS avg_d_mbps_w_without
FROM own JOIN whole USING (country, year, d_type) JOIN others USING (country, quadkey, year, d_type)
