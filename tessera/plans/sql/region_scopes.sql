-- uses: slices_cte
SELECT scope, count(*) AS features, count(DISTINCT country) AS countries FROM fs GROUP BY scope
