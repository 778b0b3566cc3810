-- Shared prefix: current-version rows of speed_tiles with period and numeric measures.
WITH latest AS (
    SELECT source_file, max(published_at) AS published_at
    FROM speed_tiles
    GROUP BY source_file
),
current_rows AS (
    SELECT s.*
    FROM speed_tiles s
    JOIN latest l ON s.source_file = l.source_file AND s.published_at = l.published_at
),
typed AS (
    SELECT
        quadkey,
        CASE WHEN isfinite(TRY_CAST(trim(avg_d_kbps) AS DOUBLE)) THEN TRY_CAST(trim(avg_d_kbps) AS DOUBLE) END AS avg_d_kbps,
        CASE WHEN isfinite(TRY_CAST(trim(avg_u_kbps) AS DOUBLE)) THEN TRY_CAST(trim(avg_u_kbps) AS DOUBLE) END AS avg_u_kbps,
        CASE WHEN isfinite(TRY_CAST(trim(avg_lat_ms) AS DOUBLE)) THEN TRY_CAST(trim(avg_lat_ms) AS DOUBLE) END AS avg_lat_ms,
        tests,
        devices,
        CAST(substr(source_file, 1, 4) AS INT) AS year,
        CAST((CAST(substr(source_file, 6, 2) AS INT) + 2) / 3 AS INT) AS quarter,
        CASE WHEN source_file LIKE '%\_fixed\_%' ESCAPE '\' THEN 'fixed' ELSE 'mobile' END AS d_type
    FROM current_rows
)
