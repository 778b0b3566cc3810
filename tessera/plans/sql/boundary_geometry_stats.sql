WITH polys AS (
    SELECT feature_id, geometry, generate_subscripts(geometry, 1) AS pi FROM boundaries
),
rings AS (
    SELECT feature_id, pi, geometry[pi][ri] AS ring, ri
    FROM (SELECT feature_id, pi, geometry, generate_subscripts(geometry[pi], 1) AS ri FROM polys)
),
verts AS (
    SELECT feature_id, pi, ri, ring, generate_subscripts(ring, 1) AS vi FROM rings
),
ring_area AS (
    SELECT feature_id, pi, ri,
        abs(sum(ring[vi][1] * ring[(vi % len(ring)) + 1][2] - ring[(vi % len(ring)) + 1][1] * ring[vi][2])) / 2 AS a,
        min(ring[vi][1]) AS min_lon, max(ring[vi][1]) AS max_lon, min(ring[vi][2]) AS min_lat, max(ring[vi][2]) AS max_lat,
        count(*) AS n,
        len(any_value(ring)) >= 4 AND any_value(ring)[1] = any_value(ring)[len(any_value(ring))] AS closed
    FROM verts GROUP BY ALL
)
SELECT b.feature_id, CAST(len(b.geometry) AS INT) AS polygons, CAST(count(r.ri) AS INT) AS rings,
    CAST(coalesce(sum(r.n), 0) AS INT) AS vertices,
    min(r.min_lon) AS min_lon, min(r.min_lat) AS min_lat, max(r.max_lon) AS max_lon, max(r.max_lat) AS max_lat,
    coalesce(sum(CASE WHEN r.ri = 1 THEN r.a ELSE -r.a END), 0.0) AS area,
    coalesce(bool_and(r.closed), true) AS closed
FROM boundaries b LEFT JOIN ring_area r ON r.feature_id = b.feature_id
GROUP BY b.feature_id, b.geometry
