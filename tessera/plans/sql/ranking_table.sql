-- uses: slices_cte ranking_cte
SELECT * FROM ranking
