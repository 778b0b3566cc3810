WITH moments AS (
    SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INT) AS year,
        CASE WHEN source_file LIKE '%\_fixed\_%' ESCAPE '\' THEN 'fixed' ELSE 'mobile' END AS d_type, published_at AS as_of
    FROM speed_tiles
),
versions AS (SELECT DISTINCT source_file, published_at FROM speed_tiles),
-- For every moment, the version of each file that counted then.
known AS (
    SELECT m.*, v.source_file, max(v.published_at) AS published_at
    FROM moments m JOIN versions v
      ON v.published_at <= m.as_of AND CAST(substr(v.source_file, 1, 4) AS INT) = m.year
     AND v.source_file LIKE '%\_' || m.d_type || '\_%' ESCAPE '\'
    GROUP BY ALL
),
rolled AS (
    SELECT k.year, k.d_type, k.as_of, substr(s.quadkey, 1, 13) AS quadkey,
        sum(CASE WHEN isfinite(TRY_CAST(trim(avg_d_kbps) AS DOUBLE)) THEN TRY_CAST(trim(avg_d_kbps) AS DOUBLE) * coalesce(tests, 0) END) AS sd,
        sum(coalesce(tests, 0)) AS tests
    FROM known k JOIN speed_tiles s ON s.source_file = k.source_file AND s.published_at = k.published_at
    WHERE s.quadkey IS NOT NULL GROUP BY ALL
),
annual AS (
    SELECT r.*, coalesce(sd, 0) / nullif(tests, 0) AS avg_d_kbps, p.pop_2020
    FROM rolled r LEFT JOIN pop_tiles p ON r.quadkey = p.quadkey
)
-- uses-inline: annual_points_cte pip_cte located_cte
, figures AS (
    SELECT country, year, d_type, as_of,
        round_even(coalesce(sum(avg_d_kbps * tests), 0) / nullif(sum(tests), 0) / 1000 * 10, 0) / 10 AS avg_d_mbps,
        round_even(coalesce(sum(avg_d_kbps * coalesce(pop_2020, 0)), 0) / nullif(sum(coalesce(pop_2020, 0)), 0) / 1000 * 10, 0) / 10 AS avg_d_mbps_w,
        round_even(sum(tests) / 1000 * 10, 0) / 10 AS k_tests
    FROM located GROUP BY ALL
)
SELECT country, year, d_type, as_of, CAST(row_number() OVER w AS INT) AS revision, avg_d_mbps, avg_d_mbps_w, k_tests,
    round_even((avg_d_mbps - lag(avg_d_mbps) OVER w) * 10, 0) / 10 AS change_mbps,
    as_of = (SELECT max(as_of) FROM moments m WHERE m.year = f.year AND m.d_type = f.d_type) AS is_current
FROM figures f WINDOW w AS (PARTITION BY country, year, d_type ORDER BY as_of)
