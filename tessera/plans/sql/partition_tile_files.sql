-- uses: current_tiles
SELECT d_type, year, quarter, CAST(count(*) AS BIGINT) AS rows, CAST(sum(coalesce(tests, 0)) AS BIGINT) AS tests,
    CAST(count(*) FILTER (WHERE avg_d_kbps IS NULL) AS BIGINT) AS bad_download
FROM typed WHERE year IN (2023, 2024) GROUP BY ALL
