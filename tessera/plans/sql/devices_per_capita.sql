-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, firsts AS (
    SELECT name_en, pop_est FROM (
        SELECT *, row_number() OVER (PARTITION BY name_en ORDER BY feature_id) AS rn FROM boundaries
    ) WHERE rn = 1
),
dev AS (SELECT country, year, d_type, CAST(sum(devices) AS BIGINT) AS devices FROM located GROUP BY ALL)
SELECT d.country, d.year, d.d_type, d.devices, f.pop_est,
    round_even(1000 * d.devices / nullif(f.pop_est, 0) * 10, 0) / 10 AS devices_per_1000
FROM dev d LEFT JOIN firsts f ON f.name_en = d.country
