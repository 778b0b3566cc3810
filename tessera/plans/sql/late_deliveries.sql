WITH f AS (SELECT source_file, min(published_at) AS first_published FROM speed_tiles GROUP BY source_file),
p AS (
    SELECT source_file,
        CAST(substr(source_file, 1, 4) AS INT) AS year,
        CAST((CAST(substr(source_file, 6, 2) AS INT) + 2) / 3 AS INT) AS quarter,
        CASE WHEN source_file LIKE '%\_fixed\_%' ESCAPE '\' THEN 'fixed' ELSE 'mobile' END AS d_type,
        first_published
    FROM f
)
SELECT a.source_file, a.year, a.quarter, a.d_type, a.first_published, CAST(count(*) AS INT) AS overtaken_by
FROM p a JOIN p b ON a.d_type = b.d_type
    AND (b.year > a.year OR (b.year = a.year AND b.quarter > a.quarter))
    AND b.first_published < a.first_published
GROUP BY ALL
