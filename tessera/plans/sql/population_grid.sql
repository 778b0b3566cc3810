-- uses: pixel_index_cte
SELECT quadkey, sum(pop) AS pop_2020 FROM pixel_index WHERE pop IS NOT NULL AND pop >= 0 GROUP BY quadkey
