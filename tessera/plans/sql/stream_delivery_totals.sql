WITH v AS (
    SELECT source_file, published_at, count(*) AS rows, sum(coalesce(tests, 0)) AS tests FROM speed_tiles GROUP BY ALL
)
SELECT source_file, max(published_at) AS published_at,
    CAST(arg_max(rows, published_at) AS BIGINT) AS rows, CAST(arg_max(tests, published_at) AS BIGINT) AS tests,
    CAST(count(*) AS INT) AS versions
FROM v GROUP BY source_file
