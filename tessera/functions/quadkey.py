"""Quadkey arithmetic of the web-mercator tile grid, as native column expressions.

A quadkey of zoom ``z`` has ``z`` base-4 digits; digit ``i`` (from the left) is
bit ``i`` of the tile column ``x`` plus twice bit ``i`` of the tile row ``y``,
most significant bit first. A prefix of a quadkey is an ancestor tile, so
rolling up to a coarser zoom is a ``substring``. Everything here compiles to
JVM expressions (no Python UDF), so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square web-mercator grid, in degrees.
MAX_LATITUDE = 85.05112878

# Zoom of the population tiles and of the annual tiles.
POPULATION_ZOOM = 13


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parent_tile(quadkey: str | Column, zoom: int) -> Column:
    """The ancestor quadkey at ``zoom``; shorter keys are returned unchanged."""
    return F.substring(_col(quadkey), 1, zoom)


def tile_x(quadkey: str | Column) -> Column:
    """Tile column encoded by a quadkey (the odd digits carry its bits)."""
    return F.conv(F.translate(_col(quadkey), "0123", "0101"), 2, 10).cast("bigint")


def tile_y(quadkey: str | Column) -> Column:
    """Tile row encoded by a quadkey (digits 2 and 3 carry its bits)."""
    return F.conv(F.translate(_col(quadkey), "0123", "0011"), 2, 10).cast("bigint")


def _row_latitude(y: Column, n: Column) -> Column:
    """Latitude in degrees of the top of (fractional) tile row ``y`` of ``n`` rows."""
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * y / n))))


def quadkey_point(quadkey: str | Column, anchor: str = "nw") -> tuple[Column, Column]:
    """(lon, lat) of a quadkey's north-west corner (``anchor='nw'``) or centre (``'center'``).

    The zoom is the key's own length, so keys of any zoom decode correctly.
    """
    if anchor not in ("nw", "center"):
        raise ValueError("anchor must be 'nw' or 'center'")
    qk = _col(quadkey)
    offset = 0.5 if anchor == "center" else 0.0
    n = F.pow(F.lit(2.0), F.length(qk))
    x = tile_x(qk) + F.lit(offset)
    y = tile_y(qk) + F.lit(offset)
    lon = x / n * F.lit(360.0) - F.lit(180.0)
    return lon, _row_latitude(y, n)


def lonlat_to_tile_xy(lon: str | Column, lat: str | Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the tile containing (lon, lat); latitude clipped to the grid.

    Points north or south of the grid fall in the first or last row.
    """
    n = float(2**zoom)
    phi = F.radians(F.least(F.greatest(_col(lat), F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE)))
    s = F.sin(phi)
    x = F.floor((_col(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(n))
    y = F.floor(
        (F.lit(0.5) - F.log((F.lit(1.0) + s) / (F.lit(1.0) - s)) / (F.lit(4.0) * F.lit(math.pi))) * F.lit(n)
    )
    top = F.lit(int(n) - 1)
    x = F.least(F.greatest(x, F.lit(0)), top).cast("bigint")
    y = F.least(F.greatest(y, F.lit(0)), top).cast("bigint")
    return x, y


def quadkey_from_xy(x: str | Column, y: str | Column, zoom: int) -> Column:
    """Interleave tile column and row into a ``zoom``-digit quadkey, leading zeros kept.

    ``bin(x)`` read as base 4 puts each bit of ``x`` in its own base-4 digit;
    adding twice the same for ``y`` gives the quadkey digits.
    """
    xs = F.conv(F.bin(_col(x)), 4, 10).cast("bigint")
    ys = F.conv(F.bin(_col(y)), 4, 10).cast("bigint")
    return F.lpad(F.conv((xs + F.lit(2) * ys).cast("string"), 10, 4), zoom, "0")


def lonlat_to_quadkey(lon: str | Column, lat: str | Column, zoom: int = POPULATION_ZOOM) -> Column:
    """Quadkey of the ``zoom`` tile containing (lon, lat)."""
    x, y = lonlat_to_tile_xy(lon, lat, zoom)
    return quadkey_from_xy(x, y, zoom)


def is_valid_quadkey(quadkey: str | Column, zoom: int) -> Column:
    """True when the key has exactly ``zoom`` digits from 0 to 3."""
    return F.coalesce(_col(quadkey).rlike(f"^[0-3]{{{zoom}}}$"), F.lit(False))


# Mean Earth radius in kilometres, for tile areas.
EARTH_RADIUS_KM = 6371.0088


def tile_area_km2(quadkey: str | Column) -> Column:
    """Area of a quadkey's tile on the sphere, in square kilometres.

    A web-mercator tile is a longitude-latitude rectangle, so its area is
    R^2 * (2 pi / 2^zoom) * (sin(north) - sin(south)).
    """
    qk = _col(quadkey)
    n = F.pow(F.lit(2.0), F.length(qk))
    y = tile_y(qk)
    north = F.radians(_row_latitude(y, n))
    south = F.radians(_row_latitude(y + F.lit(1), n))
    width = F.lit(2 * math.pi) / n
    return F.lit(EARTH_RADIUS_KM**2) * width * (F.sin(north) - F.sin(south))
