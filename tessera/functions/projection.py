"""Equal Earth projection (Šavrič, Patterson and Jenny, 2018) on the WGS84 ellipsoid.

The forward formulas are closed-form, so they are written as native column
expressions and applied to every vertex with ``transform``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ellipsoid and projection constants: WGS84 flattening, authalic radius in
# metres, and the four polynomial coefficients of Equal Earth.
FLATTENING = 1 / 298.257223563
AUTHALIC_RADIUS = 6371007.181
A1, A2, A3, A4 = 1.340264, -0.081106, 0.000893, 0.003796

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _q(sin_phi: Column) -> Column:
    e2, e = F.lit(_E2), F.lit(_E)
    return (F.lit(1.0) - e2) * (
        sin_phi / (F.lit(1.0) - e2 * sin_phi * sin_phi) + F.atanh(e * sin_phi) / e
    )


_Q_POLE = (1 - _E2) * (1 / (1 - _E2) + math.atanh(_E) / _E)


def equal_earth(lon_deg: Column, lat_deg: Column) -> tuple[Column, Column]:
    """Equal Earth (x, y) in metres of a longitude and latitude in degrees."""
    lam = F.radians(lon_deg)
    phi = F.radians(lat_deg)
    sin_beta = _q(F.sin(phi)) / F.lit(_Q_POLE)
    t = F.asin(F.lit(math.sqrt(3) / 2) * sin_beta)
    t2 = t * t
    t6 = t2 * t2 * t2
    t8 = t6 * t2
    r = F.lit(AUTHALIC_RADIUS)
    x = (
        F.lit(2 * math.sqrt(3)) * r * lam * F.cos(t)
        / (F.lit(3.0) * (F.lit(A1) + F.lit(3 * A2) * t2 + F.lit(7 * A3) * t6 + F.lit(9 * A4) * t8))
    )
    y = r * (F.lit(A1) * t + F.lit(A2) * t2 * t + F.lit(A3) * t6 * t + F.lit(A4) * t8 * t)
    return x, y
