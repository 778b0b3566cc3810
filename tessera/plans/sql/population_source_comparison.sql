-- uses: pixel_index_cte
, grid AS (SELECT quadkey, sum(pop) AS from_pixels FROM pixel_index WHERE pop >= 0 GROUP BY quadkey)
SELECT coalesce(g.quadkey, p.quadkey) AS quadkey, g.from_pixels, p.pop_2020 AS published, g.from_pixels - p.pop_2020 AS diff
FROM grid g FULL OUTER JOIN pop_tiles p ON g.quadkey = p.quadkey
