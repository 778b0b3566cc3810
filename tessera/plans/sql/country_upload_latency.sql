-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
SELECT country, year, d_type,
    round_even(coalesce(su, 0) / nullif(st, 0) / 1000 * 10, 0) / 10 AS avg_u_mbps,
    round_even(coalesce(sl, 0) / nullif(st, 0) * 10, 0) / 10 AS avg_lat_ms,
    CAST(dv AS BIGINT) AS devices
FROM (
    SELECT country, year, d_type,
        sum(CASE WHEN avg_u_kbps IS NOT NULL THEN avg_u_kbps * tests END) AS su,
        sum(CASE WHEN avg_lat_ms IS NOT NULL THEN avg_lat_ms * tests END) AS sl,
        sum(tests) AS st,
        sum(devices) AS dv
    FROM located GROUP BY ALL
)
