-- uses: slices_cte
SELECT scope, CAST(position AS INT) AS position, country FROM (
    SELECT scope, country, row_number() OVER (PARTITION BY scope ORDER BY country) AS position
    FROM (SELECT DISTINCT scope, country FROM fs WHERE country IS NOT NULL)
) WHERE position <= 5
