"""Point-in-polygon assignment of tiles to boundary features, and geometry tools.

Boundaries are ``array<array<array<array<double>>>>``: polygons, rings,
vertices, ``[lon, lat]``. The first ring of a polygon is its shell, later rings
are holes. Geometry is planar in degrees.

A point lies in a feature when some polygon's shell strictly contains it and
none of that polygon's holes contains or touches it; a point on an edge or a
vertex lies in none.

Plan. Spark has no spatial predicate, and a bare theta join would be a
nested loop, so the join gets an equi-key:

1. Every ring is cut into edges, and each edge is copied into every latitude
   band (``band_height`` degrees) it touches.
2. Edges are grouped to one row per (feature, band) holding, per ring, the
   ring's edges in that band, plus the band's edge bounding box. This side is
   bounded by the boundary layer, not by the data, and is broadcast after a
   size check.
3. Points are equi-joined on their band, with the bounding box as a range
   filter. Every edge that a horizontal line through the point crosses, and
   every edge that could touch the point, is in the point's band, so ray
   casting over the band's edges is exact.
4. Per candidate row, higher-order functions count ray crossings per ring and
   test whether the point lies on an edge. No shuffle is needed after the
   join: each (point, feature) pair is one candidate row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.projection import equal_earth
from tessera.functions.quadkey import quadkey_point
from tessera.operators.joins import broadcast_if_small

DEFAULT_BAND_HEIGHT = 0.1

#: Largest band table that is broadcast, in polygon edges (about 40 bytes each).
MAX_BROADCAST_EDGES = 4_000_000


def _closed_ring(ring: Column) -> Column:
    """The ring with its first vertex appended when it is not already closed."""
    first = F.try_element_at(ring, F.lit(1))
    return F.when(first != F.try_element_at(ring, F.lit(-1)), F.concat(ring, F.array(first))).otherwise(ring)


def boundary_rings(boundaries: DataFrame) -> DataFrame:
    """One row per (feature_id, polygon, ring) with its vertex array; positions from 0."""
    polys = boundaries.select("feature_id", F.posexplode("geometry").alias("polygon", "rings"))
    return polys.select("feature_id", "polygon", F.posexplode("rings").alias("ring", "vertices"))


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """One row per edge (feature_id, polygon, ring, x1, y1, x2, y2), rings closed if needed."""
    rings = (
        boundary_rings(boundaries)
        .where(F.size("vertices") >= 2)
        .withColumn("vertices", _closed_ring(F.col("vertices")))
    )
    edges = rings.select(
        "feature_id",
        "polygon",
        "ring",
        F.explode(
            F.expr(
                "transform(sequence(1, size(vertices) - 1), i -> "
                "named_struct('x1', vertices[i - 1][0], 'y1', vertices[i - 1][1], "
                "'x2', vertices[i][0], 'y2', vertices[i][1]))"
            )
        ).alias("e"),
    )
    out = edges.select("feature_id", "polygon", "ring", "e.x1", "e.y1", "e.x2", "e.y2")
    complete = F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull()
    return out.where(complete)


def band_index(lat: Column, band_height: float) -> Column:
    return F.floor(lat / F.lit(band_height)).cast("bigint")


def edge_bands(
    boundaries: DataFrame, band_height: float = DEFAULT_BAND_HEIGHT, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The broadcast side of the join: one row per (feature_id, band).

    ``rings`` holds, for every ring with an edge in the band, its polygon and
    ring positions and those edges; ``min_x`` .. ``max_y`` bound the edges.
    Feature attributes named in ``carry`` ride along, so callers need no
    second join to name the features. Built with a single aggregation; the
    per-ring grouping is done inside each row.
    """
    edges = boundary_edges(boundaries.select("feature_id", "geometry"))
    lo = band_index(F.least("y1", "y2"), band_height)
    hi = band_index(F.greatest("y1", "y2"), band_height)
    banded = edges.select("*", F.explode(F.sequence(lo, hi)).alias("band"))
    per_band = banded.groupBy("feature_id", "band").agg(
        F.collect_list(F.struct("polygon", "ring", "x1", "y1", "x2", "y2")).alias("_edges"),
        F.min(F.least("x1", "x2")).alias("min_x"),
        F.max(F.greatest("x1", "x2")).alias("max_x"),
        F.min(F.least("y1", "y2")).alias("min_y"),
        F.max(F.greatest("y1", "y2")).alias("max_y"),
    )
    rings = F.expr(
        "transform(array_distinct(transform(_edges, e -> named_struct('polygon', e.polygon, 'ring', e.ring))), "
        "r -> named_struct('polygon', r.polygon, 'ring', r.ring, 'edges', "
        "transform(filter(_edges, e -> e.polygon = r.polygon AND e.ring = r.ring), "
        "e -> named_struct('x1', e.x1, 'y1', e.y1, 'x2', e.x2, 'y2', e.y2))))"
    )
    out = per_band.select("feature_id", "band", rings.alias("rings"), "min_x", "max_x", "min_y", "max_y")
    if carry:
        out = out.join(boundaries.select("feature_id", *carry), "feature_id", "inner")
    return out


# Ray casting towards +x. An edge is crossed when it straddles the point's
# latitude (half-open, so a vertex on the ray is counted once) and meets the
# ray east of the point. The point touches an edge when it is inside the
# edge's bounding box and collinear with it.
_CROSSES = (
    "((e.y1 > _lat) != (e.y2 > _lat)) AND "
    "(_lon < (e.x2 - e.x1) * (_lat - e.y1) / (e.y2 - e.y1) + e.x1)"
)
_TOUCHES = (
    "(_lon >= least(e.x1, e.x2) AND _lon <= greatest(e.x1, e.x2) AND "
    "_lat >= least(e.y1, e.y2) AND _lat <= greatest(e.y1, e.y2) AND "
    "(e.x2 - e.x1) * (_lat - e.y1) = (e.y2 - e.y1) * (_lon - e.x1))"
)

_RING_STATE = (
    "transform(_rings, r -> named_struct("
    "'polygon', r.polygon, 'ring', r.ring, "
    f"'inside', aggregate(r.edges, 0, (acc, e) -> acc + CASE WHEN {_CROSSES} THEN 1 ELSE 0 END) % 2 = 1, "
    f"'touch', exists(r.edges, e -> {_TOUCHES})))"
)

_CONTAINED = (
    "exists(_ring_state, s -> s.ring = 0 AND s.inside AND NOT s.touch AND "
    "NOT exists(_ring_state, h -> h.polygon = s.polygon AND h.ring > 0 AND (h.inside OR h.touch)))"
)


def _band_side(boundaries: DataFrame, band_height: float, carry: tuple[str, ...]) -> DataFrame:
    bands = edge_bands(boundaries, band_height, carry).select(
        F.col("feature_id"),
        *carry,
        F.col("band").alias("_band"),
        F.col("rings").alias("_rings"),
        F.col("min_x").alias("_min_x"),
        F.col("max_x").alias("_max_x"),
        F.col("min_y").alias("_min_y"),
        F.col("max_y").alias("_max_y"),
    )
    return broadcast_if_small(bands, MAX_BROADCAST_EDGES, F.expr("aggregate(_rings, 0L, (n, r) -> n + size(r.edges))"))


def _with_band(points: DataFrame, lon: str, lat: str, band_height: float) -> DataFrame:
    return points.select(
        "*",
        F.col(lon).alias("_lon"),
        F.col(lat).alias("_lat"),
        band_index(F.col(lat), band_height).alias("_band"),
    )


def _in_box() -> Column:
    """The point lies inside the bounding box of the band's edges."""
    return (
        (F.col("_lon") >= F.col("_min_x"))
        & (F.col("_lon") <= F.col("_max_x"))
        & (F.col("_lat") >= F.col("_min_y"))
        & (F.col("_lat") <= F.col("_max_y"))
    )


def assign_points(
    points: DataFrame,
    boundaries: DataFrame,
    band_height: float = DEFAULT_BAND_HEIGHT,
    lon: str = "lon",
    lat: str = "lat",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Inner point-in-polygon join: one row per (point row, containing feature).

    ``points`` keeps all its columns; ``feature_id`` and the boundary columns
    named in ``carry`` are added. A point in several (overlapping) features
    gets one row each; a point in none drops. Every point row is tested on
    its own, in a single pass over ``points`` with a broadcast band table, so
    the input is never scanned twice.
    """
    bands = _band_side(boundaries, band_height, carry)
    pts = _with_band(points, lon, lat, band_height).where(F.col("_lon").isNotNull() & F.col("_lat").isNotNull())
    joined = pts.join(bands, "_band", "inner").where(_in_box())
    contained = joined.withColumn("_ring_state", F.expr(_RING_STATE)).where(F.expr(_CONTAINED))
    return contained.select(*points.columns, "feature_id", *carry)


def _hits_per_point(
    points: DataFrame, boundaries: DataFrame, keys: list[str], band_height: float, lon: str, lat: str,
    carry: tuple[str, ...],
) -> DataFrame:
    """keys + ``_hits``: the containing features of each point (empty array for none)."""
    bands = _band_side(boundaries, band_height, carry)
    pts = _with_band(points.select(*keys, lon, lat), lon, lat, band_height)
    joined = pts.join(bands, (pts["_band"] == bands["_band"]) & _in_box(), "left")
    state = F.when(F.col("_rings").isNotNull(), F.expr(_CONTAINED.replace("_ring_state", "(" + _RING_STATE + ")")))
    hit = F.struct(F.col("feature_id"), *[F.col(c) for c in carry])
    return joined.groupBy(*keys).agg(F.collect_list(F.when(F.coalesce(state, F.lit(False)), hit)).alias("_hits"))


def assign_points_left(
    points: DataFrame,
    boundaries: DataFrame,
    keys: list[str],
    band_height: float = DEFAULT_BAND_HEIGHT,
    lon: str = "lon",
    lat: str = "lat",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Like :func:`assign_points`, but a point in no feature keeps one row with null feature.

    ``keys`` identify a point row (they must be unique in ``points``); the
    output has the key columns, ``feature_id`` and ``carry``. Candidates are
    grouped per point (a shuffle of at most a few rows per point), so the
    input is still read once.
    """
    grouped = _hits_per_point(points, boundaries, keys, band_height, lon, lat, carry)
    out = grouped.select(*keys, F.explode_outer("_hits").alias("_hit"))
    return out.select(*keys, "_hit.feature_id", *[f"_hit.{c}" for c in carry])


def containing_feature_counts(
    points: DataFrame,
    boundaries: DataFrame,
    keys: list[str],
    band_height: float = DEFAULT_BAND_HEIGHT,
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """keys + ``features``: how many features contain each point (0 at sea, on borders)."""
    grouped = _hits_per_point(points, boundaries, keys, band_height, lon, lat, ())
    return grouped.select(*keys, F.size("_hits").alias("features"))


def tile_points(tiles: DataFrame, anchor: str = "nw") -> DataFrame:
    """Distinct quadkeys of ``tiles`` with the (lon, lat) of their anchor point."""
    keys = tiles.select("quadkey").where(F.col("quadkey").isNotNull()).distinct()
    x, y = quadkey_point("quadkey", anchor)
    return keys.select("quadkey", x.alias("lon"), y.alias("lat"))


def with_tile_point(tiles: DataFrame, anchor: str = "nw") -> DataFrame:
    """``tiles`` with ``_tile_lon`` and ``_tile_lat``, the anchor point of each row's quadkey."""
    x, y = quadkey_point("quadkey", anchor)
    return tiles.withColumns({"_tile_lon": x, "_tile_lat": y})


def assign_tiles(
    tiles: DataFrame,
    boundaries: DataFrame,
    anchor: str = "nw",
    band_height: float = DEFAULT_BAND_HEIGHT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(quadkey, feature_id, *carry) for every distinct quadkey of ``tiles`` and containing feature."""
    located = assign_points(tile_points(tiles, anchor), boundaries, band_height, carry=carry)
    return located.select("quadkey", "feature_id", *carry)


def locate_tile_rows(
    tiles: DataFrame,
    boundaries: DataFrame,
    anchor: str = "nw",
    band_height: float = DEFAULT_BAND_HEIGHT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every row of ``tiles`` with each feature containing its quadkey's anchor point.

    The rows of a tile (one per period and network type) are gathered first,
    so that each tile is tested once, however many periods it has; ``tiles``
    must not hold more than a few rows for each period. Rows without a
    quadkey drop out.
    """
    others = [c for c in tiles.columns if c != "quadkey"]
    nested = tiles.where(F.col("quadkey").isNotNull()).groupBy("quadkey").agg(F.collect_list(F.struct(*others)).alias("_of_tile"))
    located = assign_points(with_tile_point(nested, anchor), boundaries, band_height, "_tile_lon", "_tile_lat", carry)
    rows = located.select("quadkey", "feature_id", *carry, F.explode("_of_tile").alias("_row"))
    return rows.select(*[F.col("quadkey") if c == "quadkey" else F.col(f"_row.{c}") for c in tiles.columns], "feature_id", *carry)


def geometry_stats(boundaries: DataFrame) -> DataFrame:
    """Per feature: element counts, extent, planar area and ring closure."""
    rings = boundary_rings(boundaries)
    shoelace = F.expr(
        "CASE WHEN size(vertices) < 2 THEN 0.0 ELSE abs("
        "aggregate(sequence(1, size(vertices) - 1), cast(0.0 as double), "
        "(acc, i) -> acc + vertices[i - 1][0] * vertices[i][1] - vertices[i][0] * vertices[i - 1][1]) "
        "+ CASE WHEN vertices[0] = vertices[size(vertices) - 1] THEN 0.0 ELSE "
        "vertices[size(vertices) - 1][0] * vertices[0][1] - vertices[0][0] * vertices[size(vertices) - 1][1] "
        "END) / 2 END"
    )
    per_ring = rings.select(
        "feature_id",
        "polygon",
        "ring",
        F.size("vertices").alias("n"),
        F.expr("array_min(transform(vertices, v -> v[0]))").alias("min_lon"),
        F.expr("array_max(transform(vertices, v -> v[0]))").alias("max_lon"),
        F.expr("array_min(transform(vertices, v -> v[1]))").alias("min_lat"),
        F.expr("array_max(transform(vertices, v -> v[1]))").alias("max_lat"),
        F.when(F.col("ring") == 0, shoelace).otherwise(-shoelace).alias("signed_area"),
        (
            (F.size("vertices") >= 4)
            & F.coalesce(F.try_element_at("vertices", F.lit(1)) == F.try_element_at("vertices", F.lit(-1)), F.lit(False))
        ).alias("closed"),
    )
    stats = per_ring.groupBy("feature_id").agg(
        F.countDistinct("polygon").cast("int").alias("polygons"),
        F.count(F.lit(1)).cast("int").alias("rings"),
        F.sum("n").cast("int").alias("vertices"),
        F.min("min_lon").alias("min_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lon").alias("max_lon"),
        F.max("max_lat").alias("max_lat"),
        F.sum("signed_area").alias("area"),
        F.bool_and("closed").alias("closed"),
    )
    return boundaries.select("feature_id", F.size("geometry").cast("int").alias("n_polygons")).join(
        stats, "feature_id", "left"
    ).select(
        "feature_id",
        F.coalesce("n_polygons", F.lit(0)).alias("polygons"),
        F.coalesce("rings", F.lit(0)).alias("rings"),
        F.coalesce("vertices", F.lit(0)).alias("vertices"),
        "min_lon",
        "min_lat",
        "max_lon",
        "max_lat",
        F.coalesce("area", F.lit(0.0)).alias("area"),
        F.coalesce("closed", F.lit(True)).alias("closed"),
    )


def reproject_vertices(boundaries: DataFrame) -> DataFrame:
    """One row per stored vertex with its Equal Earth (x, y) in metres."""
    rings = boundary_rings(boundaries)
    verts = rings.select("feature_id", "polygon", "ring", F.posexplode("vertices").alias("vertex", "v"))
    x, y = equal_earth(F.col("v")[0], F.col("v")[1])
    return verts.select(
        F.col("feature_id").cast("int"),
        F.col("polygon").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        x.alias("x"),
        y.alias("y"),
    )
