-- uses: slices_cte
SELECT DISTINCT 'year' AS kind, CAST(NULL AS VARCHAR) AS scope, CAST(year AS VARCHAR) AS value FROM speed_summary
UNION ALL
SELECT DISTINCT 'region', NULL, region_wb FROM boundaries WHERE region_wb IS NOT NULL
UNION ALL
SELECT DISTINCT 'country', scope, country FROM fs WHERE country IS NOT NULL
