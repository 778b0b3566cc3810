WITH chosen AS (SELECT DISTINCT country FROM speed_summary ORDER BY country DESC LIMIT 5),
rows AS (
    SELECT country, year, avg_d_mbps_w AS speed FROM speed_summary
    WHERE d_type = 'fixed' AND k_tests >= 1 AND country IN (SELECT country FROM chosen)
)
SELECT country, year, speed,
    CAST(row_number() OVER (PARTITION BY year ORDER BY speed DESC NULLS LAST, country) AS INT) AS rank,
    year = (SELECT max(year) FROM rows) AS latest
FROM rows
