"""Column expressions for zone geometry.

Inverse Lambert conformal conic projection (two standard parallels, on an
ellipsoid) after Snyder, *Map Projections: A Working Manual* (1987), ch. 15,
and shoelace area and centroid moments of closed rings. The projection
constants are computed once in Python; the per-vertex work is Spark
expressions, so it runs in the executors and inside code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dms(degrees: float, minutes: float = 0.0) -> float:
    return math.radians(degrees + minutes / 60.0)


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic projection with two standard parallels.

    Angles are in radians, lengths in metres; ``unit`` converts input
    coordinates to metres.
    """

    a: float
    e2: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float
    unit: float

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1.0 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4.0 - phi / 2.0) / ((1.0 - es) / (1.0 + es)) ** (self.e / 2.0)

    @property
    def n(self) -> float:
        m1, m2 = self._m(self.lat1), self._m(self.lat2)
        t1, t2 = self._t(self.lat1), self._t(self.lat2)
        return (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))

    @property
    def big_f(self) -> float:
        return self._m(self.lat1) / (self.n * self._t(self.lat1) ** self.n)

    @property
    def rho0(self) -> float:
        return self.a * self.big_f * self._t(self.lat0) ** self.n


# New York Long Island state plane (NAD83), US survey feet: GRS80 ellipsoid,
# standard parallels 41°02′ and 40°40′ N, origin 40°10′ N 74° W,
# false easting 300,000 m, false northing 0, 1 ft = 1200/3937 m.
NY_LONG_ISLAND_FEET = LambertConic(
    a=6378137.0,
    e2=0.0066943800229,
    lat1=_dms(41, 2),
    lat2=_dms(40, 40),
    lat0=_dms(40, 10),
    lon0=_dms(-74),
    false_easting=300000.0,
    false_northing=0.0,
    unit=1200.0 / 3937.0,
)

# Fixed-point steps for the latitude; each step gains roughly two decimal digits.
LATITUDE_STEPS = 12


def inverse_lambert(x: Column, y: Column, proj: LambertConic = NY_LONG_ISLAND_FEET) -> tuple[Column, Column]:
    """Longitude and latitude in degrees of projected coordinates (x, y)."""
    n, big_f, rho0, a, e = proj.n, proj.big_f, proj.rho0, proj.a, proj.e
    xm = x * F.lit(proj.unit) - F.lit(proj.false_easting)
    ym = F.lit(rho0) - (y * F.lit(proj.unit) - F.lit(proj.false_northing))
    sign = 1.0 if n > 0 else -1.0
    rho = F.lit(sign) * F.sqrt(xm * xm + ym * ym)
    t = F.pow(rho / F.lit(a * big_f), F.lit(1.0 / n))
    theta = F.atan2(F.lit(sign) * xm, F.lit(sign) * ym)
    lon = theta / F.lit(n) + F.lit(proj.lon0)

    def step(phi: Column, _: Column) -> Column:
        es = F.lit(e) * F.sin(phi)
        return F.lit(math.pi / 2.0) - F.lit(2.0) * F.atan(t * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2.0)))

    start = F.lit(math.pi / 2.0) - F.lit(2.0) * F.atan(t)
    lat = F.aggregate(F.sequence(F.lit(1), F.lit(LATITUDE_STEPS)), start, step)
    return F.degrees(lon), F.degrees(lat)


def reproject_geometry(geometry: Column, proj: LambertConic = NY_LONG_ISLAND_FEET) -> Column:
    """Nested polygons of rings of ``[x, y]`` vertices mapped to ``[lon, lat]`` in degrees."""

    def vertex(v: Column) -> Column:
        lon, lat = inverse_lambert(v[0], v[1], proj)
        return F.array(lon, lat)

    return F.transform(geometry, lambda poly: F.transform(poly, lambda ring: F.transform(ring, vertex)))


def ring_moments(ring: Column, origin: Column | None = None) -> Column:
    """Shoelace sums of a closed ring: struct(area, mx, my).

    With ``origin``, an ``[x, y]`` near the ring, the sums are taken relative to it, so that small
    areas don't drown in the rounding of large coordinates.

    For each edge (x0, y0) -> (x1, y1): c = x0 y1 - x1 y0, area = Σc / 2,
    mx = Σ(x0 + x1) c / 6, my = Σ(y0 + y1) c / 6, in the ring's own winding.
    """
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    left, low = (origin[0], origin[1]) if origin is not None else (F.lit(0.0), F.lit(0.0))

    def add(acc: Column, i: Column) -> Column:
        x0, y0 = ring[i][0] - left, ring[i][1] - low
        x1, y1 = ring[i + 1][0] - left, ring[i + 1][1] - low
        c = x0 * y1 - x1 * y0
        return F.struct(
            (acc["a"] + c).alias("a"),
            (acc["mx"] + (x0 + x1) * c).alias("mx"),
            (acc["my"] + (y0 + y1) * c).alias("my"),
        )

    sums = F.when(
        F.size(ring) >= 2, F.aggregate(F.sequence(F.lit(0), F.size(ring) - 2), zero, add)
    ).otherwise(zero)
    return F.struct(
        (sums["a"] / F.lit(2.0)).alias("area"),
        (sums["mx"] / F.lit(6.0)).alias("mx"),
        (sums["my"] / F.lit(6.0)).alias("my"),
    )
