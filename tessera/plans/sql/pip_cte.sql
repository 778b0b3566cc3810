-- Shared CTE: point-in-polygon of the points in CTE pts(quadkey, lon, lat); defines assigned(quadkey, feature_id).
, polys AS (
    SELECT feature_id, geometry, generate_subscripts(geometry, 1) AS pi FROM boundaries
),
rings AS (
    SELECT feature_id, pi, geometry[pi] AS poly, generate_subscripts(geometry[pi], 1) AS ri FROM polys
),
ring_verts AS (
    SELECT feature_id, pi, ri, poly[ri] AS ring, generate_subscripts(poly[ri], 1) AS vi FROM rings
),
segs AS (
    SELECT feature_id, pi, ri,
        ring[vi][1] AS x1, ring[vi][2] AS y1, ring[vi + 1][1] AS x2, ring[vi + 1][2] AS y2
    FROM ring_verts
    WHERE vi < len(ring)
),
ring_box AS (
    SELECT feature_id, pi, ri,
        min(least(x1, x2)) AS min_x, max(greatest(x1, x2)) AS max_x,
        min(least(y1, y2)) AS min_y, max(greatest(y1, y2)) AS max_y
    FROM segs GROUP BY ALL
),
candidates AS (
    SELECT p.quadkey, p.lon, p.lat, b.feature_id, b.pi, b.ri
    FROM pts p JOIN ring_box b
      ON p.lon BETWEEN b.min_x AND b.max_x AND p.lat BETWEEN b.min_y AND b.max_y
),
ring_state AS (
    SELECT c.quadkey, c.feature_id, c.pi, c.ri,
        sum(CASE WHEN (s.y1 > c.lat) <> (s.y2 > c.lat)
                  AND c.lon < (s.x2 - s.x1) * (c.lat - s.y1) / (s.y2 - s.y1) + s.x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
        bool_or(c.lon BETWEEN least(s.x1, s.x2) AND greatest(s.x1, s.x2)
            AND c.lat BETWEEN least(s.y1, s.y2) AND greatest(s.y1, s.y2)
            AND (s.x2 - s.x1) * (c.lat - s.y1) = (s.y2 - s.y1) * (c.lon - s.x1)) AS touch
    FROM candidates c JOIN segs s ON c.feature_id = s.feature_id AND c.pi = s.pi AND c.ri = s.ri
    GROUP BY ALL
),
poly_state AS (
    SELECT quadkey, feature_id, pi,
        bool_or(ri = 1 AND inside AND NOT touch) AS in_shell,
        bool_or(ri > 1 AND (inside OR touch)) AS in_hole
    FROM ring_state GROUP BY ALL
),
assigned AS (
    SELECT DISTINCT quadkey, feature_id FROM poly_state WHERE in_shell AND NOT in_hole
)
