-- uses: slices_cte impact_cte
SELECT * FROM impact
