-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
SELECT country, year, d_type, CAST(position AS INT) AS position, quadkey, tests, avg_d_kbps, pop_2020
FROM (
    SELECT *, row_number() OVER (PARTITION BY country, year, d_type ORDER BY tests DESC, quadkey) AS position
    FROM (SELECT DISTINCT country, year, d_type, quadkey, tests, avg_d_kbps, pop_2020 FROM located)
)
WHERE position <= 10
