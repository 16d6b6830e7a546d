"""Geometry as ordinary Spark columns.

A point is ``struct<x: double, y: double>``; a geometry is
``array<array<array<point>>>``: polygons, their rings (the first is the
shell, the rest are holes) and each ring's vertices, closed. All functions
return Column expressions that run inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the spherical Mercator projection (EPSG:3857), metres.
WEB_MERCATOR_RADIUS = 6378137.0
# Mean Earth radius used for great-circle distances, metres.
EARTH_RADIUS_M = 6371008.8


def point(x: Column, y: Column) -> Column:
    """A point, NULL when either coordinate is NULL."""
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def web_mercator_x(lon: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS) * F.radians(lon)


def web_mercator_y(lat: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two latitude/longitude points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# ------------------------------------------------------------- rings

def _edges(ring: Column, f) -> Column:
    """``f(a, b)`` for every segment (a, b) of a ring, as an array."""
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, F.greatest(n - 1, F.lit(0))),
                      F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), f)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring; negative when clockwise."""
    terms = _edges(ring, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"])
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2


def ring_length(ring: Column) -> Column:
    """Total length of a ring's segments."""
    terms = _edges(ring, lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def ring_without_repeats(ring: Column) -> Column:
    """The ring's vertices, each run of equal ones once, also across its ends."""
    before = F.concat(F.slice(ring, -1, 1), F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))))
    marked = F.zip_with(ring, before, lambda a, b: F.when(a != b, a))
    return F.when(F.size(ring) > 0, F.array_compact(marked)).otherwise(ring)


def ring_closed(ring: Column) -> Column:
    return (F.size(ring) > 0) & (F.get(ring, 0) == F.element_at(ring, -1))


def geometry_area(geom: Column) -> Column:
    """Sum over polygons of |shell area| minus the |areas| of its holes."""
    def polygon_area(poly: Column) -> Column:
        holes = F.aggregate(F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + F.abs(ring_signed_area(r)))
        return F.abs(ring_signed_area(F.get(poly, 0))) - holes
    return F.aggregate(geom, F.lit(0.0), lambda acc, p: acc + polygon_area(p))


def geometry_length(geom: Column) -> Column:
    return F.aggregate(F.flatten(geom), F.lit(0.0), lambda acc, r: acc + ring_length(r))


def geometry_vertices(geom: Column) -> Column:
    """All vertices of all rings and polygons, in order."""
    return F.flatten(F.flatten(geom))


# ------------------------------------------------------ point in polygon

def _meets(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """Whether a ray from (px, py) towards +x crosses a segment (``c``), and whether the point is on it (``o``)."""
    # The division only runs for segments that straddle the ray's line.
    crosses = F.when((ay > py) != (by > py),
                     px < ax + (py - ay) * (bx - ax) / (by - ay)).otherwise(F.lit(False))
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    on = ((cross == 0) & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
          & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))
    return F.struct(crosses.alias("c"), on.alias("o"))


def _contained(met: Column, boundary: bool) -> Column:
    """Even-odd rule over all segments of a ring, in one pass."""
    acc0 = F.struct(F.lit(False).alias("inside"), F.lit(False).alias("on"))
    r = F.aggregate(met, acc0, lambda acc, e: F.struct(
        (acc["inside"] != F.coalesce(e["c"], F.lit(False))).alias("inside"),
        (acc["on"] | e["o"]).alias("on")))
    return (r["inside"] | r["on"]) if boundary else (r["inside"] & ~r["on"])


def ring_contains(ring: Column, px: Column, py: Column, boundary: bool) -> Column:
    """Even-odd containment of (px, py); ``boundary`` decides whether a point
    on a segment counts."""
    return _contained(_edges(ring, lambda a, b: _meets(a["x"], a["y"], b["x"], b["y"], px, py)), boundary)


def segments_contain(segments: Column, px: Column, py: Column, boundary: bool) -> Column:
    """Like :func:`ring_contains`, for an array of segments (ax, ay, bx, by)."""
    return _contained(F.transform(segments, lambda s: _meets(s["ax"], s["ay"], s["bx"], s["by"], px, py)), boundary)


def geometry_contains(geom: Column, px: Column, py: Column) -> Column:
    """True when the point is inside or on the shell of some polygon and not
    strictly inside any of that polygon's holes."""
    def polygon_contains(poly: Column) -> Column:
        shell = ring_contains(F.get(poly, 0), px, py, boundary=True)
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
        in_hole = F.exists(holes, lambda h: ring_contains(h, px, py, boundary=False))
        return shell & ~in_hole
    return F.exists(geom, polygon_contains)


# ---------------------------------------------------------- reprojection

class ObliqueMercator:
    """Inverse Hotine Oblique Mercator, variant A (EPSG method 9812), on an
    ellipsoid, following Snyder (1987) and the EPSG guidance note 7-2.

    The defaults are the state's district map projection on GRS 80, with the
    grid angle equal to the azimuth and no datum shift.
    """

    #: The defaults under their names in projection files.
    PARAMETERS = {"false_easting": 2546731.496, "false_northing": -4354009.816, "scale_factor": 0.9996,
                  "azimuth": -22.74444, "longitude_of_center": -86.0, "latitude_of_center": 45.3091666666667}

    def __init__(self, a: float = 6378137.0, inv_f: float = 298.257222101,
                 lat_c: float = 45.3091666666667, lon_c: float = -86.0,
                 azimuth: float = -22.74444, k0: float = 0.9996,
                 false_easting: float = 2546731.496,
                 false_northing: float = -4354009.816):
        f = 1.0 / inv_f
        e2 = f * (2 - f)
        e = math.sqrt(e2)
        phic, alpha = math.radians(lat_c), math.radians(azimuth)
        self.e2, self.alpha = e2, alpha
        self.fe, self.fn = false_easting, false_northing
        self.B = math.sqrt(1 + e2 * math.cos(phic) ** 4 / (1 - e2))
        self.A = a * self.B * k0 * math.sqrt(1 - e2) / (1 - e2 * math.sin(phic) ** 2)
        t0 = math.tan(math.pi / 4 - phic / 2) / \
            ((1 - e * math.sin(phic)) / (1 + e * math.sin(phic))) ** (e / 2)
        D = self.B * math.sqrt(1 - e2) / (math.cos(phic) * math.sqrt(1 - e2 * math.sin(phic) ** 2))
        F_ = D + math.copysign(math.sqrt(max(D * D - 1, 0.0)), phic)
        self.H = F_ * t0 ** self.B
        self.gamma0 = math.asin(math.sin(alpha) / D)
        self.lambda0 = math.radians(lon_c) - math.asin((F_ - 1 / F_) / 2 * math.tan(self.gamma0)) / self.B

    def inverse(self, x: Column, y: Column) -> Column:
        """``struct(x = longitude, y = latitude)`` in degrees for metres (x, y)."""
        ca, sa = math.cos(self.alpha), math.sin(self.alpha)
        A, B, H = self.A, self.B, self.H
        cg, sg = math.cos(self.gamma0), math.sin(self.gamma0)
        e2 = self.e2
        c2 = e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360
        c4 = 7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520
        c6 = 7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120
        c8 = 4279 * e2 ** 4 / 161280
        dx, dy = x - F.lit(self.fe), y - F.lit(self.fn)
        v = dx * ca - dy * sa
        u = dy * ca + dx * sa
        Q = F.exp(-F.lit(B) * v / A)
        S = (Q - F.lit(1.0) / Q) / 2
        T = (Q + F.lit(1.0) / Q) / 2
        V = F.sin(F.lit(B) * u / A)
        U = (V * cg + S * sg) / T
        t = F.pow(F.lit(H) / F.sqrt((F.lit(1.0) + U) / (F.lit(1.0) - U)), 1.0 / B)
        chi = F.lit(math.pi / 2) - 2 * F.atan(t)
        phi = (chi + F.sin(2 * chi) * c2 + F.sin(4 * chi) * c4
               + F.sin(6 * chi) * c6 + F.sin(8 * chi) * c8)
        lam = F.lit(self.lambda0) - F.atan2(S * cg - V * sg, F.cos(F.lit(B) * u / A)) / B
        return F.struct(F.degrees(lam).alias("x"), F.degrees(phi).alias("y"))


def reproject_geometry(geom: Column, to_lonlat) -> Column:
    """Apply a point transform to every vertex, keeping the nesting."""
    return F.transform(geom, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda p: to_lonlat(p["x"], p["y"]))))
