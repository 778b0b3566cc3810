-- uses: current_tiles annual_cte annual_points_cte pip_cte located_cte
, shares AS (
    SELECT country, d_type, year, quadkey, avg_d_kbps / 1000 AS speed,
        tests / sum(tests) OVER (PARTITION BY country, d_type, year) AS share
    FROM located WHERE tests > 0
),
tile AS (SELECT country, d_type, year, quadkey, any_value(speed) AS speed, sum(share) AS share FROM shares GROUP BY ALL),
means AS (SELECT country, d_type, year, sum(share * speed) AS mean FROM tile GROUP BY ALL),
years AS (
    SELECT n.country, n.d_type, n.year, n.mean - l.mean AS change, (n.mean + l.mean) / 2 AS m
    FROM means n JOIN means l ON n.country = l.country AND n.d_type = l.d_type AND n.year = l.year + 1
),
pairs AS (
    SELECT coalesce(n.country, l.country) AS country, coalesce(n.d_type, l.d_type) AS d_type, coalesce(n.year, l.year + 1) AS year,
        l.share AS a, l.speed AS u, n.share AS b, n.speed AS v
    FROM tile n FULL JOIN tile l ON n.country = l.country AND n.d_type = l.d_type AND n.quadkey = l.quadkey AND n.year = l.year + 1
)
SELECT y.country, y.d_type, y.year, round_even(round(any_value(change) * 1000, 6), 0) / 1000 AS change_mbps,
    round_even(round(coalesce(sum((a + b) / 2 * (v - u)), 0) * 1000, 6), 0) / 1000 AS speed_effect,
    round_even(round(coalesce(sum((b - a) * ((u + v) / 2 - m)), 0) * 1000, 6), 0) / 1000 AS mix_effect,
    round_even(round((coalesce(sum(CASE WHEN a IS NULL THEN b * (v - m) END), 0) - coalesce(sum(CASE WHEN b IS NULL THEN a * (u - m) END), 0)) * 1000, 6), 0) / 1000 AS coverage_effect
FROM years y JOIN pairs b ON y.country = b.country AND y.d_type = b.d_type AND y.year = b.year
GROUP BY y.country, y.d_type, y.year
