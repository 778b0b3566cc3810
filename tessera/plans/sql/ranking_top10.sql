-- uses: slices_cte ranking_cte
SELECT * FROM ranking WHERE rank_mbps <= 10
