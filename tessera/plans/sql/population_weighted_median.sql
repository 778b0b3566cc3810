-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, v AS (
    SELECT country, year, d_type, avg_d_kbps AS v, sum(pop_2020) AS w
    FROM located WHERE avg_d_kbps IS NOT NULL AND pop_2020 > 0 GROUP BY ALL
),
c AS (
    SELECT *, sum(w) OVER (PARTITION BY country, year, d_type ORDER BY v) AS cum,
        sum(w) OVER (PARTITION BY country, year, d_type) AS total
    FROM v
)
SELECT country, year, d_type, any_value(total) AS pop_total,
    round_even(min(v) FILTER (WHERE cum >= 0.5 * total) / 1000 * 10, 0) / 10 AS median_d_mbps
FROM c GROUP BY ALL
