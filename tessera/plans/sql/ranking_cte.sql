-- Shared CTE: the ranking table as ranking (needs matched).
, r1 AS (
    SELECT *, row_number() OVER (PARTITION BY scope, year, d_type ORDER BY avg_d_mbps DESC NULLS LAST, feature_id) AS rank_mbps
    FROM matched
),
r2 AS (
    SELECT *, row_number() OVER (PARTITION BY scope, year, d_type ORDER BY avg_d_mbps_w DESC NULLS LAST, rank_mbps) AS rank_mbps_w
    FROM r1
),
ranking AS (
    SELECT scope, year, d_type, country, CAST(rank_mbps AS INT) AS rank_mbps, avg_d_mbps,
        CAST(rank_mbps_w AS INT) AS rank_mbps_w, avg_d_mbps_w, CAST(rank_mbps_w - rank_mbps AS INT) AS rank_shift,
        round_even(1000 * k_tests / nullif(pop_est / 1000, 0) * 10, 0) / 10 AS tests_per_1000
    FROM r2
)
