-- uses: pixel_index_cte
SELECT pixel_id, quadkey, pop FROM pixel_index
