WITH firsts AS (
    SELECT name_en, pop_est FROM (
        SELECT *, row_number() OVER (PARTITION BY name_en ORDER BY feature_id) AS rn FROM boundaries
    ) WHERE rn = 1
)
SELECT s.country, s.year, s.d_type, s.k_tests, f.pop_est,
    round_even(1000 * s.k_tests / nullif(f.pop_est / 1000, 0) * 10, 0) / 10 AS tests_per_1000
FROM speed_summary s JOIN firsts f ON f.name_en = s.country
