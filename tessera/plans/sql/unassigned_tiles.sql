-- uses: current_tiles annual_cte annual_points_cte pip_cte
SELECT year, d_type,
    CAST(count(*) FILTER (WHERE quadkey NOT IN (SELECT quadkey FROM assigned)) AS BIGINT) AS tiles,
    CAST(coalesce(sum(tests) FILTER (WHERE quadkey NOT IN (SELECT quadkey FROM assigned)), 0) AS BIGINT) AS tests,
    coalesce(sum(tests) FILTER (WHERE quadkey NOT IN (SELECT quadkey FROM assigned)), 0) / nullif(sum(tests), 0) AS share_tests
FROM annual
GROUP BY year, d_type
