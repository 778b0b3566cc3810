-- Shared CTE: centres of the annual tiles as pts(quadkey, lon, lat) (needs annual).
, pts AS (
    SELECT quadkey,
        (CAST(('0b' || translate(quadkey, '0123', '0101'))::BIGINT AS DOUBLE) + 0.5) / 8192 * 360 - 180 AS lon,
        degrees(atan(sinh(pi() * (1 - 2 * (CAST(('0b' || translate(quadkey, '0123', '0011'))::BIGINT AS DOUBLE) + 0.5) / 8192)))) AS lat
    FROM (SELECT DISTINCT quadkey FROM annual)
)
