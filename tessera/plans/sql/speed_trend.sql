-- uses: slices_cte
, chosen AS (
    SELECT scope, country FROM (
        SELECT scope, country, row_number() OVER (PARTITION BY scope ORDER BY country) AS p
        FROM (SELECT DISTINCT scope, country FROM fs WHERE country IS NOT NULL)
    ) WHERE p <= 5
),
long AS (
    SELECT c.scope, e.d_type, 'unweighted' AS metric, e.country, e.year, e.avg_d_mbps AS speed
    FROM elig e JOIN chosen c ON c.country = e.country
    UNION ALL
    SELECT c.scope, e.d_type, 'weighted' AS metric, e.country, e.year, e.avg_d_mbps_w AS speed
    FROM elig e JOIN chosen c ON c.country = e.country
)
SELECT scope, d_type, metric, country, year, speed,
    CAST(row_number() OVER (PARTITION BY scope, d_type, metric, year ORDER BY speed DESC NULLS LAST, country) AS INT) AS rank,
    year = max(year) OVER (PARTITION BY scope, d_type, metric) AS latest
FROM long
