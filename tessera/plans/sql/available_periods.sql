WITH periods AS (
    SELECT CAST(y AS INT) AS year, CAST(q AS INT) AS quarter, t AS d_type,
        printf('%d-%02d-01_performance_%s_tiles.parquet', y, 3 * (q - 1) + 1, t) AS source_file
    FROM range(2019, 2025) a(y), range(1, 5) b(q), (VALUES ('fixed'), ('mobile')) c(t)
),
versions AS (
    SELECT source_file, published_at, count(*) AS n FROM speed_tiles GROUP BY ALL
),
per_file AS (
    SELECT source_file, CAST(count(*) AS INT) AS versions, max(published_at) AS latest_published_at,
        arg_max(n, published_at) AS current_rows
    FROM versions GROUP BY source_file
)
SELECT p.year, p.quarter, p.d_type, f.source_file IS NOT NULL AS found,
    CAST(coalesce(f.versions, 0) AS INT) AS versions, CAST(coalesce(f.current_rows, 0) AS BIGINT) AS current_rows,
    f.latest_published_at
FROM periods p LEFT JOIN per_file f ON f.source_file = p.source_file
