WITH first AS (
    SELECT name_en AS country, arg_min(struct_pack(g := gdp_md_est, p := pop_est), feature_id) AS f FROM boundaries GROUP BY ALL
),
rows AS (
    SELECT s.country, year, d_type, avg_d_mbps_w, f.g * 1000000 / nullif(f.p, 0) AS gdp_per_head
    FROM speed_summary s JOIN first USING (country) WHERE k_tests >= 1
),
points AS (
    SELECT *, ln(gdp_per_head) AS x, ln(avg_d_mbps_w) AS y FROM rows WHERE gdp_per_head > 0 AND avg_d_mbps_w > 0
),
lines AS (
    SELECT year, d_type, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT country, year, d_type, avg_d_mbps_w, gdp_per_head,
    exp(intercept + slope * ln(CASE WHEN gdp_per_head > 0 THEN gdp_per_head END)) AS expected_mbps,
    round_even((avg_d_mbps_w / expected_mbps - 1) * 100 * 10, 0) / 10 AS gap_pct
FROM rows LEFT JOIN lines USING (year, d_type)
