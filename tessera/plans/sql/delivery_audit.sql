WITH d AS (
    SELECT source_file, published_at, count(*) AS n,
        any_value(quadkey) IS NULL AS null_key,
        NOT (coalesce(isfinite(TRY_CAST(trim(any_value(avg_d_kbps)) AS DOUBLE)), false)
             AND coalesce(isfinite(TRY_CAST(trim(any_value(avg_u_kbps)) AS DOUBLE)), false)
             AND coalesce(isfinite(TRY_CAST(trim(any_value(avg_lat_ms)) AS DOUBLE)), false)) AS bad,
        any_value(tests) IS NULL AS null_tests
    FROM speed_tiles
    GROUP BY quadkey, tile, avg_d_kbps, avg_u_kbps, avg_lat_ms, avg_lat_down_ms, avg_lat_up_ms, tests, devices, source_file, published_at
)
SELECT source_file, published_at, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
    CAST(sum(CASE WHEN null_key THEN n ELSE 0 END) AS BIGINT) AS null_quadkey_rows,
    CAST(sum(CASE WHEN bad THEN n ELSE 0 END) AS BIGINT) AS bad_measure_rows,
    CAST(sum(CASE WHEN null_tests THEN n ELSE 0 END) AS BIGINT) AS null_tests_rows,
    published_at < max(published_at) OVER (PARTITION BY source_file) AS superseded
FROM d GROUP BY source_file, published_at
