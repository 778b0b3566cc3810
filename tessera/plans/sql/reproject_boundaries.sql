WITH polys AS (
    SELECT feature_id, geometry, generate_subscripts(geometry, 1) AS pi FROM boundaries
),
rings AS (
    SELECT feature_id, pi, ri, geometry[pi][ri] AS ring
    FROM (SELECT feature_id, pi, geometry, generate_subscripts(geometry[pi], 1) AS ri FROM polys)
),
verts AS (
    SELECT feature_id, pi, ri, vi, radians(ring[vi][1]) AS lam, radians(ring[vi][2]) AS phi
    FROM (SELECT *, generate_subscripts(ring, 1) AS vi FROM rings)
),
k AS (
    SELECT (1 / 298.257223563) * (2 - 1 / 298.257223563) AS e2, sqrt((1 / 298.257223563) * (2 - 1 / 298.257223563)) AS e
),
b AS (
    SELECT v.*,
        ((1 - e2) * (sin(phi) / (1 - e2 * sin(phi) * sin(phi)) + atanh(e * sin(phi)) / e))
        / ((1 - e2) * (1 / (1 - e2) + atanh(e) / e)) AS sin_beta
    FROM verts v, k
),
t AS (SELECT *, asin(sqrt(3) / 2 * sin_beta) AS th FROM b)
SELECT CAST(feature_id AS INT) AS feature_id, CAST(pi - 1 AS INT) AS polygon, CAST(ri - 1 AS INT) AS ring, CAST(vi - 1 AS INT) AS vertex,
    2 * sqrt(3) * 6371007.181 * lam * cos(th)
        / (3 * (1.340264 + 3 * -0.081106 * th ^ 2 + 7 * 0.000893 * th ^ 6 + 9 * 0.003796 * th ^ 8)) AS x,
    6371007.181 * (1.340264 * th + -0.081106 * th ^ 3 + 0.000893 * th ^ 7 + 0.003796 * th ^ 9) AS y
FROM t
