"""Hexagonal map cells computed as plain column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpwork.functions.common import as_column

EARTH_RADIUS_M = 6_371_000.0
DEFAULT_HEX_RADIUS_M = 10_000.0


def hex_cell(lat, lon, lat0, radius_m: float = DEFAULT_HEX_RADIUS_M) -> Column:
    """Axial (q, r) of the pointy-top hexagon holding a point, as a struct.

    The point is projected to metres on a plane tangent at latitude `lat0`
    (degrees, a number or a Column), then rounded to the nearest cube
    coordinate; the coordinate that moved most is rebuilt from the other two
    so that q + r + s = 0.
    """
    lat, lon = as_column(lat), as_column(lon)
    lat0 = lat0 if isinstance(lat0, Column) else F.lit(float(lat0))
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon) * F.cos(F.radians(lat0))
    y = F.lit(EARTH_RADIUS_M) * F.radians(lat)
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - y / F.lit(3.0)) / F.lit(radius_m)
    r = (F.lit(2.0 / 3.0) * y) / F.lit(radius_m)
    s = -q - r
    rq, rr, rs = (F.floor(v + F.lit(0.5)) for v in (q, r, s))
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    hex_q = F.when(fix_q, -rr - rs).otherwise(rq)
    hex_r = F.when(fix_r, -rq - rs).otherwise(rr)
    return F.struct(hex_q.cast("bigint").alias("hex_q"), hex_r.cast("bigint").alias("hex_r"))
