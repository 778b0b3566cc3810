SELECT substr(quadkey, 1, 9) AS quadkey, sum(pop_2020) AS pop_2020, CAST(count(*) AS BIGINT) AS tiles
FROM pop_tiles GROUP BY 1
