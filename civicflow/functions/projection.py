"""State-plane coordinates to longitude and latitude as Column arithmetic.

Only the pair the traffic-count files use is supported: New York Long Island state plane
(NAD83, US survey feet; a Lambert conformal conic with two standard parallels) to
geographic longitude and latitude. The inverse projection follows the published
formulas for the ellipsoidal Lambert conformal conic (Snyder, Map Projections: A Working
Manual, 1987), with a fixed number of iterations for the latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.util import col

# GRS80 ellipsoid and the zone's projection parameters (degrees, metres).
A = 6378137.0
INV_F = 298.257222101
LAT_1, LAT_2, LAT_0, LON_0 = 41.0 + 2.0 / 60, 40.0 + 40.0 / 60, 40.0 + 10.0 / 60, -74.0
FALSE_EASTING_M, FALSE_NORTHING_M = 300000.0, 0.0
US_FOOT_M = 1200.0 / 3937.0

_E2 = 2 / INV_F - (1 / INV_F) ** 2
_E = math.sqrt(_E2)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    return math.tan(math.pi / 4 - phi / 2) / ((1 - _E * math.sin(phi)) / (1 + _E * math.sin(phi))) ** (_E / 2)


_P1, _P2, _P0 = (math.radians(v) for v in (LAT_1, LAT_2, LAT_0))
N = (math.log(_m(_P1)) - math.log(_m(_P2))) / (math.log(_t(_P1)) - math.log(_t(_P2)))
F_ = _m(_P1) / (N * _t(_P1) ** N)
RHO_0 = A * F_ * _t(_P0) ** N


def state_plane_to_lonlat(x_ft, y_ft, iterations: int = 6) -> Column:
    """``struct(lon, lat)`` in degrees from state-plane feet; nulls stay null."""
    x = col(x_ft) * US_FOOT_M - FALSE_EASTING_M
    y = col(y_ft) * US_FOOT_M - FALSE_NORTHING_M
    dy = F.lit(RHO_0) - y
    rho = F.sqrt(x * x + dy * dy) * (1 if N > 0 else -1)
    t = F.pow(rho / (A * F_), 1 / N)
    theta = F.atan2(x, dy)
    lon = theta / N + math.radians(LON_0)

    def closer(phi, _):
        es = F.lit(_E) * F.sin(phi)
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), _E / 2))

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), F.lit(math.pi / 2) - 2 * F.atan(t), closer)
    return F.struct(F.degrees(lon).alias("lon"), F.degrees(phi).alias("lat"))


def lonlat_to_state_plane(lon: float, lat: float) -> tuple[float, float]:
    """Forward projection of one point to state-plane feet (for checks and fixed points)."""
    phi, lam = math.radians(lat), math.radians(lon)
    rho = A * F_ * _t(phi) ** N
    theta = N * (lam - math.radians(LON_0))
    x = rho * math.sin(theta) + FALSE_EASTING_M
    y = RHO_0 - rho * math.cos(theta) + FALSE_NORTHING_M
    return x / US_FOOT_M, y / US_FOOT_M


def wkt_point_xy(c) -> Column:
    """``struct(x, y)`` from ``POINT (x y)`` text; other text gives nulls."""
    v = F.trim(col(c))
    pattern = r"^POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)$"
    ok = v.rlike(pattern)
    return F.struct(F.when(ok, F.regexp_extract(v, pattern, 1).cast("double")).alias("x"),
                    F.when(ok, F.regexp_extract(v, pattern, 2).cast("double")).alias("y"))
