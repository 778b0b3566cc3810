-- Shared CTE: north-west corners of every tested zoom-13 tile (all file versions) as pts (needs current_tiles).
, tested AS (
    SELECT DISTINCT substr(quadkey, 1, 13) AS quadkey FROM speed_tiles WHERE quadkey IS NOT NULL
),
pts AS (
    SELECT quadkey,
        CAST(('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS DOUBLE) / 8192 * 360 - 180 AS lon,
        degrees(atan(sinh(pi() * (1 - 2 * CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) / 8192)))) AS lat
    FROM tested
)
