-- uses: current_tiles annual_cte
SELECT year, d_type, CAST(position AS INT) AS position, quadkey, avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices, pop_2020
FROM (SELECT *, row_number() OVER (PARTITION BY year, d_type ORDER BY quadkey) AS position FROM annual)
WHERE position <= 5
