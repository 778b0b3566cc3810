-- uses: slices_cte map_cte
SELECT scope, year, d_type, metric, breaks FROM map_brk
