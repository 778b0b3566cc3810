WITH v AS (
    SELECT source_file, published_at, count(*) AS rows, sum(coalesce(tests, 0)) AS tests FROM speed_tiles GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY published_at DESC) AS k FROM v),
pairs AS (
    SELECT n.source_file, o.published_at AS old_published_at, n.published_at AS new_published_at,
        o.rows AS old_rows, n.rows AS new_rows, o.tests AS old_tests, n.tests AS new_tests
    FROM r n JOIN r o ON n.source_file = o.source_file AND n.k = 1 AND o.k = 2
),
keys AS (SELECT DISTINCT source_file, published_at, quadkey FROM speed_tiles WHERE quadkey IS NOT NULL)
SELECT p.source_file, p.old_published_at, p.new_published_at,
    CAST(p.old_rows AS BIGINT) AS old_rows, CAST(p.new_rows AS BIGINT) AS new_rows,
    CAST(p.old_tests AS BIGINT) AS old_tests, CAST(p.new_tests AS BIGINT) AS new_tests,
    CAST((SELECT count(*) FROM (
        SELECT quadkey FROM keys k WHERE k.source_file = p.source_file AND k.published_at = p.new_published_at
        EXCEPT
        SELECT quadkey FROM keys k WHERE k.source_file = p.source_file AND k.published_at = p.old_published_at)) AS BIGINT) AS tiles_added,
    CAST((SELECT count(*) FROM (
        SELECT quadkey FROM keys k WHERE k.source_file = p.source_file AND k.published_at = p.old_published_at
        EXCEPT
        SELECT quadkey FROM keys k WHERE k.source_file = p.source_file AND k.published_at = p.new_published_at)) AS BIGINT) AS tiles_removed
FROM pairs p
