-- Shared CTE: every pop_pixels row with the zoom-13 quadkey of its centre, as pixel_index.
WITH clipped AS (
    SELECT pixel_id, lon, pop, radians(least(greatest(lat, -85.05112878), 85.05112878)) AS phi FROM pop_pixels
),
xy AS (
    SELECT pixel_id, pop,
        CAST(least(greatest(floor((lon + 180) / 360 * 8192), 0), 8191) AS BIGINT) AS x,
        CAST(least(greatest(floor((0.5 - ln((1 + sin(phi)) / (1 - sin(phi))) / (4 * pi())) * 8192), 0), 8191) AS BIGINT) AS y
    FROM clipped
),
pixel_index AS (
    SELECT pixel_id, pop,
        array_to_string(list_transform(range(12, -1, -1), lambda i: ((x >> i) & 1) + 2 * ((y >> i) & 1)), '') AS quadkey
    FROM xy
)
