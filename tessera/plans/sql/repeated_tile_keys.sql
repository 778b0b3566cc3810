-- uses: current_tiles
, d AS (
    SELECT quadkey, source_file, count(*) AS n, any_value(tests) AS tests
    FROM current_rows WHERE quadkey IS NOT NULL
    GROUP BY quadkey, tile, avg_d_kbps, avg_u_kbps, avg_lat_ms, avg_lat_down_ms, avg_lat_up_ms, tests, devices, source_file, published_at
)
SELECT source_file, quadkey, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
    CAST(sum(coalesce(tests, 0) * n) AS BIGINT) AS tests
FROM d GROUP BY ALL HAVING sum(n) > 1
