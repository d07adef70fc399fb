"""Planar geometry as Spark column expressions.

Polygons are read from WKT into ``array<array<struct<x double, y double>>>``
(outer ring first, then holes). Projection, hexagonal cells, point-in-polygon
and segment tests are built from arithmetic and higher-order array functions,
so they run in the JVM with no per-row Python.

Projection: Albers equal-area conic on the GRS80 ellipsoid, standard
parallels 18 S and 36 S, origin latitude 0, central meridian 132 E, metres,
no false origin (Snyder 1987, "Map Projections: A Working Manual", eq. 14-1
to 14-4 and 3-12).

Cells: pointy-top regular hexagons with edge ``s`` metres; cell ``(q, r)``
(axial coordinates) has centre ``x = s*sqrt(3)*(q + r/2)``, ``y = 1.5*s*r``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the projection's parameters.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
STANDARD_PARALLELS = (-18.0, -36.0)
ORIGIN_LATITUDE = 0.0
CENTRAL_MERIDIAN = 132.0
DEFAULT_CELL_EDGE_M = 5000.0

_E2 = 2 * GRS80_F - GRS80_F**2
_E = math.sqrt(_E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - _E2) * (s / (1 - _E2 * s * s) - (1 / (2 * _E)) * math.log((1 - _E * s) / (1 + _E * s)))


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - _E2 * s * s)


_P1, _P2 = (math.radians(p) for p in STANDARD_PARALLELS)
_N = (_m(_P1) ** 2 - _m(_P2) ** 2) / (_q(_P2) - _q(_P1))
_C = _m(_P1) ** 2 + _N * _q(_P1)
_RHO0 = GRS80_A * math.sqrt(_C - _N * _q(math.radians(ORIGIN_LATITUDE))) / _N


def albers(lon: Column, lat: Column) -> Column:
    """Projected ``struct<x, y>`` in metres for longitude/latitude in degrees."""
    phi = F.radians(lat)
    s = F.sin(phi)
    q = F.lit(1 - _E2) * (
        s / (F.lit(1.0) - F.lit(_E2) * s * s)
        - F.lit(1 / (2 * _E)) * F.log((F.lit(1.0) - F.lit(_E) * s) / (F.lit(1.0) + F.lit(_E) * s))
    )
    rho = F.lit(GRS80_A) * F.sqrt(F.lit(_C) - F.lit(_N) * q) / F.lit(_N)
    theta = F.lit(_N) * F.radians(lon - F.lit(CENTRAL_MERIDIAN))
    return F.struct((rho * F.sin(theta)).alias("x"), (F.lit(_RHO0) - rho * F.cos(theta)).alias("y"))


def project_rings(rings: Column) -> Column:
    """Project every vertex of lon/lat rings to the plane."""
    return F.transform(rings, lambda ring: F.transform(ring, lambda p: albers(p["x"], p["y"])))


# --- WKT ----------------------------------------------------------------------------------

_POLYGON_BODY = r"(?i)^\s*POLYGON\s*\(\s*\((.*)\)\s*\)\s*$"
_EMPTY = r"(?i)^\s*POLYGON\s+EMPTY\s*$"
_NUMBER = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
_VERTEX = rf"^\s*{_NUMBER}\s+{_NUMBER}\s*$"


def wkt_is_empty(wkt: Column) -> Column:
    return wkt.rlike(_EMPTY)


def wkt_rings(wkt: Column) -> Column:
    """Rings of a WKT polygon as arrays of ``struct<x, y>``; null if it cannot be read.

    A vertex that is not two numbers makes the whole polygon unreadable. Any white space counts as a space.
    """
    wkt = F.regexp_replace(wkt, r"\s+", " ")
    body = F.regexp_extract(wkt, _POLYGON_BODY, 1)
    ring_texts = F.split(body, r"\)\s*,\s*\(")
    vertex_texts = F.transform(ring_texts, lambda r: F.split(r, ","))
    ok = F.forall(vertex_texts, lambda r: F.forall(r, lambda v: v.rlike(_VERTEX)))
    rings = F.transform(
        vertex_texts,
        lambda r: F.transform(
            r,
            lambda v: F.struct(
                F.split(F.trim(v), r"\s+")[0].cast("double").alias("x"),
                F.split(F.trim(v), r"\s+")[1].cast("double").alias("y"),
            ),
        ),
    )
    readable = wkt.rlike(_POLYGON_BODY) & (F.length(F.trim(body)) > 0) & ok
    return F.when(readable, rings)


def dedupe_consecutive(rings: Column) -> Column:
    """Drop vertices equal to the one before them in each ring."""
    return F.transform(
        rings,
        lambda ring: F.filter(
            ring,
            lambda p, i: F.when(i == 0, F.lit(True)).otherwise(
                (p["x"] != ring[i - 1]["x"]) | (p["y"] != ring[i - 1]["y"])
            ),
        ),
    )


# --- planar measures and predicates ----------------------------------------------------------

def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a closed ring (relative to its first vertex)."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    n = F.size(ring)
    terms = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: (ring[i]["x"] - x0) * (ring[i + 1]["y"] - y0) - (ring[i + 1]["x"] - x0) * (ring[i]["y"] - y0),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def polygon_area(rings: Column) -> Column:
    """Area of outer ring less holes, positive whatever the orientation (planar units squared)."""
    areas = F.transform(rings, lambda r: F.abs(ring_signed_area2(r)) / 2)
    holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), F.lit(0.0), lambda a, t: a + t)
    return areas[0] - holes


def _extent(ring: Column) -> Column:
    """Longer side of a ring's bounding box."""
    sides = [F.transform(ring, lambda p: p[axis]) for axis in ("x", "y")]
    return F.greatest(*(F.array_max(side) - F.array_min(side) for side in sides))


def is_thin(ring: Column, width: float = 1e-12) -> Column:
    """The signed area of a closed ring is no more than rounding leaves, for a ring of its length."""
    return F.abs(ring_signed_area2(ring)) <= F.lit(width) * _extent(ring)


def encloses_nothing(ring: Column, width: float = 1e-12) -> Column:
    """A closed ring whose edges don't cross between their ends encloses no area, even where loops run both ways.

    Between the heights of neighbouring vertices, the ring bounds trapezoids. Their widths at half height, times
    their heights, give the area that it encloses.
    """
    edges = F.transform(F.sequence(F.lit(0), F.size(ring) - 2), lambda i: F.struct(ring[i].alias("a"), ring[i + 1].alias("b")))
    heights = F.array_sort(F.array_distinct(F.transform(ring, lambda p: p["y"])))
    slabs = F.filter(F.transform(heights, lambda y, i: F.struct(y.alias("low"), F.get(heights, i + 1).alias("high"))), lambda b: b["high"].isNotNull())

    def slab_area(slab):
        y = (slab["low"] + slab["high"]) / 2
        hits = F.filter(edges, lambda e: (e["a"]["y"] > y) != (e["b"]["y"] > y))
        xs = F.transform(hits, lambda e: (e["b"]["x"] - e["a"]["x"]) * (y - e["a"]["y"]) / (e["b"]["y"] - e["a"]["y"]) + e["a"]["x"])
        return F.aggregate(F.array_sort(xs), F.lit(0.0), lambda inner, x: x - inner) * (slab["high"] - slab["low"])

    return F.aggregate(F.transform(slabs, slab_area), F.lit(0.0), lambda total, a: total + a) * 2 <= F.lit(width) * _extent(ring)


def _orient(ax, ay, bx, by, cx, cy):
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(ax, ay, bx, by, px, py):
    """p lies within the bounding box of a-b (used after a collinearity test)."""
    return (
        (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
    )


def segments_touch(p1, p2, q1, q2) -> Column:
    """Closed segments p1-p2 and q1-q2 share at least one point."""
    ax, ay, bx, by = p1["x"], p1["y"], p2["x"], p2["y"]
    cx, cy, dx, dy = q1["x"], q1["y"], q2["x"], q2["y"]
    o1, o2 = _orient(ax, ay, bx, by, cx, cy), _orient(ax, ay, bx, by, dx, dy)
    o3, o4 = _orient(cx, cy, dx, dy, ax, ay), _orient(cx, cy, dx, dy, bx, by)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (
        proper
        | ((o1 == 0) & _on_segment(ax, ay, bx, by, cx, cy))
        | ((o2 == 0) & _on_segment(ax, ay, bx, by, dx, dy))
        | ((o3 == 0) & _on_segment(cx, cy, dx, dy, ax, ay))
        | ((o4 == 0) & _on_segment(cx, cy, dx, dy, bx, by))
    )


def segments_cross(p1, p2, q1, q2) -> Column:
    """Segments cross properly (each strictly separates the other's ends)."""
    ax, ay, bx, by = p1["x"], p1["y"], p2["x"], p2["y"]
    cx, cy, dx, dy = q1["x"], q1["y"], q2["x"], q2["y"]
    return (_orient(ax, ay, bx, by, cx, cy) * _orient(ax, ay, bx, by, dx, dy) < 0) & (
        _orient(cx, cy, dx, dy, ax, ay) * _orient(cx, cy, dx, dy, bx, by) < 0
    )


def ring_self_intersects(ring: Column) -> Column:
    """Two edges of a closed ring that are not neighbours share a point."""
    m = F.size(ring) - 1  # number of edges
    return F.exists(
        F.sequence(F.lit(0), m - 1),
        lambda i: F.exists(
            F.sequence(i + 2, F.greatest(m - 1, i + 2)),
            lambda j: F.when((j > m - 1) | ((i == 0) & (j == m - 1)), F.lit(False)).otherwise(
                segments_touch(ring[i], ring[i + 1], ring[j], ring[j + 1])
            ),
        ),
    )


def rings_cross(a: Column, b: Column) -> Column:
    """Some edge of ring a properly crosses some edge of ring b."""
    return F.exists(
        F.sequence(F.lit(0), F.size(a) - 2),
        lambda i: F.exists(
            F.sequence(F.lit(0), F.size(b) - 2),
            lambda j: segments_cross(a[i], a[i + 1], b[j], b[j + 1]),
        ),
    )


def point_in_ring(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray casting: point strictly inside a closed ring (boundary undefined)."""
    crossings = F.aggregate(
        F.sequence(F.lit(0), F.size(ring) - 2),
        F.lit(0),
        lambda acc, i: acc
        + F.when(
            ((ring[i]["y"] > py) != (ring[i + 1]["y"] > py))
            & (
                px
                < (ring[i + 1]["x"] - ring[i]["x"]) * (py - ring[i]["y"]) / (ring[i + 1]["y"] - ring[i]["y"])
                + ring[i]["x"]
            ),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    return F.pmod(crossings, F.lit(2)) == 1


def point_on_ring(ring: Column, px: Column, py: Column, tol: float = 1e-3) -> Column:
    """Point lies on an edge of the ring, within ``tol`` planar units."""
    return F.exists(
        F.sequence(F.lit(0), F.size(ring) - 2),
        lambda i: _near_segment(ring[i], ring[i + 1], px, py, tol),
    )


def passes_through(ring: Column, other: Column) -> Column:
    """Closed ring ``other`` has parts inside and parts outside ``ring``, given that no two edges cross between their ends.

    Each edge of ``other`` is cut where vertices of ``ring`` lie on it. A piece is then inside, outside or on
    ``ring`` as a whole, and its middle tells which.
    """

    def middles(i):
        ax, ay, bx, by = other[i]["x"], other[i]["y"], other[i + 1]["x"], other[i + 1]["y"]
        dx, dy = bx - ax, by - ay
        met = F.filter(ring, lambda p: (_orient(ax, ay, bx, by, p["x"], p["y"]) == 0) & _on_segment(ax, ay, bx, by, p["x"], p["y"]))
        shares = F.transform(met, lambda p: ((p["x"] - ax) * dx + (p["y"] - ay) * dy) / (dx * dx + dy * dy))
        sorted_cuts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), shares)))
        # An array of one element gives the cuts a name, so that they are worked out once.
        centres = F.flatten(F.transform(F.array(sorted_cuts), lambda cuts: F.transform(
            F.slice(cuts, 2, F.size(cuts) - 1), lambda t, k: (cuts[k] + t) / 2
        )))
        return F.transform(centres, lambda t: F.struct((ax + t * dx).alias("x"), (ay + t * dy).alias("y")))

    points = F.flatten(F.transform(F.sequence(F.lit(0), F.size(other) - 2), middles))
    off_ring = F.filter(points, lambda p: ~point_on_ring(ring, p["x"], p["y"], 1e-12))
    return F.size(F.array_distinct(F.transform(off_ring, lambda p: point_in_ring(ring, p["x"], p["y"])))) > 1


def _near_segment(a, b, px, py, tol):
    ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * dx + (py - ay) * dy) / len2))).otherwise(
        F.lit(0.0)
    )
    cx, cy = ax + t * dx, ay + t * dy
    return (px - cx) * (px - cx) + (py - cy) * (py - cy) <= F.lit(tol * tol)


def point_in_polygon(rings: Column, px: Column, py: Column) -> Column:
    """Point inside the outer ring and not inside any hole."""
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    return point_in_ring(rings[0], px, py) & ~F.exists(holes, lambda h: point_in_ring(h, px, py))


def point_in_or_on_polygon(rings: Column, px: Column, py: Column, tol: float = 1e-3) -> Column:
    """Point inside the polygon or on its outer boundary."""
    return point_in_polygon(rings, px, py) | point_on_ring(rings[0], px, py, tol)


# --- clipping --------------------------------------------------------------------------------

def half_planes(*planes) -> Column:
    """Half-planes ``nx * x + ny * y <= c`` from (nx, ny, c), for :func:`clip_ring`."""
    as_column = lambda v: v if isinstance(v, Column) else F.lit(float(v))
    return F.array(*(F.struct(*(as_column(v).alias(n) for n, v in zip(("nx", "ny", "c"), plane))) for plane in planes))


def _before(ring, i):
    return F.element_at(ring, F.when(i == 0, F.lit(-1)).otherwise(i))


def clip_ring(ring: Column, planes: Column) -> Column:
    """The part of a ring inside all half-planes, clipped by one after the other (Sutherland and Hodgman 1974).

    Parts of a ring that falls into several are joined along the cut, which doesn't change its signed area.
    """
    nothing = F.array().cast("array<struct<x:double,y:double>>")

    def clip(points, plane):
        def beyond(p):
            return p["x"] * plane["nx"] + p["y"] * plane["ny"] - plane["c"]

        def step(p, i):
            last = _before(points, i)
            a, b = beyond(last), beyond(p)
            cut = F.struct(*((last[v] + (p[v] - last[v]) * a / (a - b)).alias(v) for v in ("x", "y")))
            return F.when(a * b < 0, F.when(b < 0, F.array(cut, p)).otherwise(F.array(cut))).when(b <= 0, F.array(p)).otherwise(nothing)

        return F.flatten(F.transform(points, step))

    return F.aggregate(planes, ring, clip)


def clipped_area(ring: Column) -> Column:
    """Area within a ring that need not repeat its first vertex and may be empty."""
    crosses = F.transform(ring, lambda p, i: _before(ring, i)["x"] * p["y"] - p["x"] * _before(ring, i)["y"])
    return F.abs(F.aggregate(crosses, F.lit(0.0), lambda total, c: total + c)) / 2


def clipped_length(ring: Column) -> Column:
    """Length of the outline of such a ring."""
    sides = F.transform(ring, lambda p, i: F.hypot(p["x"] - _before(ring, i)["x"], p["y"] - _before(ring, i)["y"]))
    return F.aggregate(sides, F.lit(0.0), lambda total, c: total + c)


# --- hexagonal cells -------------------------------------------------------------------------

SQRT3 = math.sqrt(3.0)


def cell_area(s: float) -> float:
    """Area of a cell with edge ``s``."""
    return 1.5 * SQRT3 * s * s


def cell_planes(s: float) -> Column:
    """The half-planes that bound a cell, relative to its centre."""
    angles = [math.radians(60 * k) for k in range(6)]
    return half_planes(*((math.cos(a), math.sin(a), s * SQRT3 / 2) for a in angles))


def cell_center(q: Column, r: Column, s: float) -> Column:
    """Centre ``struct<x, y>`` of cell (q, r)."""
    return F.struct(
        (F.lit(s * SQRT3) * (q + r / 2)).alias("x"), (F.lit(1.5 * s) * r).alias("y")
    )


def cell_of_point(x: Column, y: Column, s: float) -> Column:
    """``struct<q, r>`` of the cell whose centre is nearest the point (cube rounding)."""
    fq = (F.lit(SQRT3 / 3) * x - F.lit(1 / 3) * y) / F.lit(s)
    fr = (F.lit(2 / 3) * y) / F.lit(s)
    fs = -fq - fr
    rq, rr, rs = F.round(fq), F.round(fr), F.round(fs)
    dq, dr, ds = F.abs(rq - fq), F.abs(rr - fr), F.abs(rs - fs)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.struct(q.cast("bigint").alias("q"), r.cast("bigint").alias("r"))


def cell_corners(q: Column, r: Column, s: float) -> Column:
    """The six corners of a pointy-top cell, as an array of ``struct<x, y>``."""
    c = cell_center(q, r, s)
    pts = []
    for k in range(6):
        ang = math.radians(60 * k - 30)
        pts.append(
            F.struct(
                (c["x"] + F.lit(s * math.cos(ang))).alias("x"), (c["y"] + F.lit(s * math.sin(ang))).alias("y")
            )
        )
    return F.array(*pts)


def parent_cell(q: Column, r: Column) -> Column:
    """Parent cell one level coarser: (round((3q + r) / 7), round((2r - q) / 7))."""
    pq = F.round((F.lit(3) * q + r) / F.lit(7.0)).cast("bigint")
    pr = F.round((F.lit(2) * r - q) / F.lit(7.0)).cast("bigint")
    return F.struct(pq.alias("q"), pr.alias("r"))
