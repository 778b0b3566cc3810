-- uses: slices_cte decile_cte
SELECT scope, year, d_type, metric, breaks FROM dbrk
