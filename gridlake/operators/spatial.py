"""Postal-area polygons, hexagonal grid cells and areal interpolation.

Polygons are WKT text in degrees. Validity is checked on the degree plane;
areas, cells and point assignment use the equal-area plane of
:mod:`gridlake.functions.geometry`. Polygon-to-cell conversion explodes each
polygon's bounding box one row of cells at a time and repartitions those rows
before the per-cell tests, so one huge rural postcode spreads over many tasks.
Point-to-region assignment is an equi-join on coarse tiles followed by an exact
point-in-polygon test, never a cross join.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions import geometry as G
from gridlake.sources.tables import cut_lineage

CURRENT_EDITION = "2021"
CELL_MODES = ("center", "cover", "contain")
REGION_TILE_M = 50_000.0


# --- validity and area ---------------------------------------------------------------------

def _edges(staged: DataFrame) -> DataFrame:
    """One row per ring edge: (_gid, ring, i, m = edges in ring, x1, y1, x2, y2)."""
    rings = staged.select("_gid", F.posexplode("rings").alias("ring", "_r"))
    e = rings.select(
        "_gid", "ring", (F.size("_r") - 1).alias("m"),
        F.posexplode(F.arrays_zip(F.slice("_r", 1, F.size("_r") - 1), F.slice("_r", 2, F.size("_r") - 1))).alias("i", "_e"),
    )
    return e.select(
        "_gid", "ring", "m", "i",
        F.col("_e.0.x").alias("x1"), F.col("_e.0.y").alias("y1"), F.col("_e.1.x").alias("x2"), F.col("_e.1.y").alias("y2"),
    )


def _side(edge: str, x: str, y: str) -> str:
    """SQL for the side of ``edge`` on which a point lies: -1, 0 or 1."""
    return f"signum(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _touches_end(edge: str, x: str, y: str) -> str:
    """SQL: an end of another edge lies on ``edge``."""
    box = " AND ".join(f"{v} BETWEEN least({edge}.{n}1, {edge}.{n}2) AND greatest({edge}.{n}1, {edge}.{n}2)" for n, v in (("x", x), ("y", y)))
    return f"({box} AND {_side(edge, x, y)} = 0)"


_ENDS = [(edge, f"{other}.x{end}", f"{other}.y{end}") for edge, other in (("a", "b"), ("b", "a")) for end in (1, 2)]
# Edges a and b cross between their ends, or share any point. As text, they reach Spark in one call each.
EDGES_CROSS = f"({_side(*_ENDS[0])} * {_side(*_ENDS[1])} < 0 AND {_side(*_ENDS[2])} * {_side(*_ENDS[3])} < 0)"
EDGES_TOUCH = f"({EDGES_CROSS} OR {' OR '.join(_touches_end(*end) for end in _ENDS)})"


def self_intersecting(staged: DataFrame, edges_per_band: int = 8) -> DataFrame:
    """Polygons where two non-neighbouring edges of a ring touch, or two rings cross: (_gid, crossed).

    ``crossed`` lists the rings that cross themselves between the ends of two edges, and so enclose an area.

    Edges are bucketed into horizontal bands of their polygon (about
    ``edges_per_band`` edges high) and every band an edge spans gets a copy;
    only edges sharing a band are compared, in an equi-join. Exact: two
    segments that share a point share the band holding that point's y.
    """
    e = _edges(staged)
    span = e.groupBy("_gid").agg(
        F.min(F.least("y1", "y2")).alias("_y0"), F.max(F.greatest("y1", "y2")).alias("_y1"), F.count(F.lit(1)).alias("_n")
    )
    e = e.join(span, "_gid")
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(edges_per_band)))
    h = F.greatest((F.col("_y1") - F.col("_y0")) / nb, F.lit(1e-300))
    def band_of(y):
        return F.least(F.floor((y - F.col("_y0")) / h), nb - 1).cast("bigint")

    banded = e.select(
        "_gid", "ring", "m", "i", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(band_of(F.least("y1", "y2")), band_of(F.greatest("y1", "y2")))).alias("band"),
    )
    a = banded.alias("a")
    b = banded.alias("b")
    apart = "a.ring < b.ring OR (a.ring = b.ring AND b.i >= a.i + 2 AND NOT (a.i = 0 AND b.i = a.m - 1))"
    pairs = a.join(b, F.expr("a._gid = b._gid AND a.band = b.band")).where(f"({apart}) AND {EDGES_TOUCH}")
    met = pairs.groupBy(F.col("a._gid").alias("_gid"), F.col("a.ring").alias("ring"), F.col("b.ring").alias("other")).agg(
        F.expr(f"max({EDGES_CROSS})").alias("between_ends")
    )
    # Two rings may touch. They cross if edges cross between their ends, or if one passes through the other at a vertex.
    one_ring = F.col("ring") == F.col("other")
    through = G.passes_through(F.col("rings")[F.col("ring")], F.col("rings")[F.col("other")])
    bad = met.join(staged.select("_gid", "rings"), "_gid").where(F.when(one_ring | F.col("between_ends"), True).otherwise(through))
    return bad.groupBy("_gid").agg(F.collect_set(F.when(one_ring & F.col("between_ends"), F.col("ring"))).alias("crossed"))


def polygon_rings(df: DataFrame, geom_col: str = "geometry") -> DataFrame:
    """Adds ``rings`` (lon/lat, consecutive repeats merged) and ``reason`` (null when valid).

    Parsing and the per-ring checks run as column expressions on a stored copy
    of the (small) polygon table; the self-intersection test is a banded
    self-join of edges, joined back by a row id.
    """
    g = F.col(geom_col)
    staged = df.withColumn("_gid", F.monotonically_increasing_id()).withColumn("_raw", G.wkt_rings(g)).withColumn(
        "rings", G.dedupe_consecutive(F.col("_raw"))
    )
    rings = F.col("rings")
    open_ring = F.exists(
        rings, lambda r: (r[0]["x"] != r[F.size(r) - 1]["x"]) | (r[0]["y"] != r[F.size(r) - 1]["y"])
    )
    few = F.exists(rings, lambda r: F.size(r) < 4)
    flat = F.filter(F.transform(rings, lambda r, i: F.when(G.is_thin(r), i)), lambda i: i.isNotNull())
    early = (
        F.when(g.isNull(), "null")
        .when(G.wkt_is_empty(g), "empty")
        .when(F.col("_raw").isNull(), "unparseable")
        .when(open_ring, "open_ring")
        .when(few, "too_few_points")
    )
    staged = cut_lineage(staged.withColumn("_early", early).withColumn("_flat", F.when(early.isNull(), flat)).drop("_raw"))
    out = staged.join(self_intersecting(staged.where(F.col("_early").isNull())), "_gid", "left")
    # Loops can cancel out in the signed area; a ring that crosses itself still encloses some.
    uncrossed = F.array_except("_flat", F.coalesce("crossed", F.array().cast("array<int>")))
    no_area = F.exists(uncrossed, lambda i: G.encloses_nothing(F.col("rings")[i]))
    reason = F.coalesce("_early", F.when(no_area, "zero_area").when(F.col("crossed").isNotNull(), "self_intersection"))
    return out.withColumn("reason", reason).drop("_early", "_flat", "crossed", "_gid")


def polygon_validity(areas: DataFrame) -> DataFrame:
    """One row per input row: postcode, edition, valid, first reason found."""
    checked = polygon_rings(areas)
    return checked.select("postcode", "edition", F.col("reason").isNull().alias("valid"), "reason")


def valid_polygons(areas: DataFrame) -> DataFrame:
    """Valid rows with their rings projected to the plane (``xy``)."""
    checked = polygon_rings(areas).where(F.col("reason").isNull())
    return checked.withColumn("xy", G.project_rings(F.col("rings")))


def polygon_area(areas: DataFrame) -> DataFrame:
    """Planar area in km² of each valid polygon on the equal-area plane, holes subtracted."""
    v = valid_polygons(areas)
    return v.select("postcode", "edition", (G.polygon_area(F.col("xy")) / F.lit(1e6)).alias("area_km2"))


def boundary_mismatch(areas: DataFrame, old: str = "2016", new: str = CURRENT_EDITION) -> DataFrame:
    """Postcodes in only one edition, or whose outline text changed between them."""
    a = areas.where(F.col("edition") == old).select("postcode", F.col("geometry").alias("g_old"), F.lit(True).alias("in_old"))
    b = areas.where(F.col("edition") == new).select("postcode", F.col("geometry").alias("g_new"), F.lit(True).alias("in_new"))
    j = a.join(b, "postcode", "full")
    status = (
        F.when(F.col("in_new").isNull(), F.lit(f"only_{old}"))
        .when(F.col("in_old").isNull(), F.lit(f"only_{new}"))
        .when(~F.col("g_old").eqNullSafe(F.col("g_new")), F.lit("changed"))
    )
    return j.select("postcode", status.alias("status")).where(F.col("status").isNotNull())


# --- polygons to cells ---------------------------------------------------------------------

def _bbox(xy: Column):
    outer = xy[0]
    xs = F.transform(outer, lambda p: p["x"])
    ys = F.transform(outer, lambda p: p["y"])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def _cell_rows(polys: DataFrame, key_cols: list[str], s: float, partitions: int | None = None) -> DataFrame:
    """Each projected polygon once for every row of cells that its bounding box reaches, spread over tasks."""
    _, _, ymin, ymax = _bbox(F.col("xy"))
    low, high = (F.floor(ymin / F.lit(1.5 * s)) - 1).cast("bigint"), (F.ceil(ymax / F.lit(1.5 * s)) + 1).cast("bigint")
    rows = polys.select(*key_cols, "xy", F.explode(F.sequence(low, high)).alias("cell_r"))
    return rows.repartition(partitions) if partitions else rows.repartition(*key_cols, "cell_r")


def _outline_edges(xy: Column) -> Column:
    return F.flatten(F.transform(xy, lambda ring: F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2), lambda i: F.struct(ring[i].alias("a"), ring[i + 1].alias("b"))
    )))


def _x_at(edge, y):
    a, b = edge["a"], edge["b"]
    return (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]


def _centre_crossings(y: Column) -> Column:
    """Sorted x at which the outline ``xy`` crosses the line of a row's centres; each two bound an inside stretch."""
    hits = F.filter(_outline_edges(F.col("xy")), lambda e: (e["a"]["y"] > y) != (e["b"]["y"] > y))
    return F.array_sort(F.transform(hits, lambda e: _x_at(e, y)))


def polygons_to_cells(
    polys: DataFrame,
    key_cols: list[str],
    resolution: float = G.DEFAULT_CELL_EDGE_M,
    mode: str = "center",
    partitions: int | None = None,
) -> DataFrame:
    """Hexagonal cells of projected polygons (column ``xy``), one row per (key, cell).

    ``center`` keeps cells whose centre is inside; a polygon holding no centre
    gets the cell of its first vertex. ``cover`` keeps cells sharing area with
    the polygon; ``contain`` keeps cells wholly inside it (see :func:`shared_areas`).
    """
    if mode not in CELL_MODES:
        raise ValueError(f"mode must be one of {CELL_MODES}")
    s = float(resolution)
    if mode != "center":
        shared = shared_areas(polys, key_cols, s, partitions)
        return (shared.where("whole") if mode == "contain" else shared).select(*key_cols, "cell_q", "cell_r", F.lit(mode).alias("mode"))
    rows = _cell_rows(polys, key_cols, s, partitions)
    w = F.lit(s * G.SQRT3)
    xy = F.col("xy")
    # Scanline: the centres of row r lie on y = 1.5*s*r. Each stretch inside holds a run of q.
    spans = rows.select(*key_cols, "cell_r", _centre_crossings(F.lit(1.5 * s) * F.col("cell_r")).alias("_xs"))
    spans = spans.select(
        *key_cols, "cell_r", "_xs",
        F.explode(F.sequence(F.lit(0), (F.size("_xs") / 2).cast("int") - 1)).alias("_k"),
    ).where(F.size("_xs") >= 2)
    lo = F.ceil(F.col("_xs")[F.col("_k") * 2] / w - F.col("cell_r") / 2)
    hi = F.floor(F.col("_xs")[F.col("_k") * 2 + 1] / w - F.col("cell_r") / 2)
    cells = spans.where(hi >= lo).select(
        *key_cols, F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("cell_q"), "cell_r"
    )
    first = polys.select(*key_cols, G.cell_of_point(xy[0][0]["x"], xy[0][0]["y"], s).alias("_c"))
    fallback = first.join(cells.select(*key_cols).distinct(), key_cols, "left_anti").select(
        *key_cols, F.col("_c.q").alias("cell_q"), F.col("_c.r").alias("cell_r")
    )
    return cells.unionByName(fallback).distinct().withColumn("mode", F.lit(mode))


def shared_areas(
    polys: DataFrame, key_cols: list[str], resolution: float = G.DEFAULT_CELL_EDGE_M, partitions: int | None = None,
    rounding_m: float = 1e-8,
) -> DataFrame:
    """The area that each projected polygon (column ``xy``) shares with each cell: (keys, cell_q, cell_r, shared_m2, whole).

    Cells that share no area, or only touch the outline, are left out. ``whole`` marks those with no part outside the
    polygon. Holes are outside. Strips narrower than ``rounding_m`` count as nothing, as coordinates are no finer.

    Only cells that an edge reaches are clipped, each from the strip of the outline that its row of cells spans. All
    others lie inside or outside as a whole, and their centre tells which. So the work grows with the length of the
    outlines, not with the square of it or with their area.
    """
    s = float(resolution)
    w = s * G.SQRT3
    r = F.col("cell_r")
    y = F.lit(1.5 * s) * r
    low, high = y - F.lit(s), y + F.lit(s)

    def reached(e):
        """Cells of the row that one edge may touch."""
        a, b = e["a"], e["b"]
        level = a["y"] == b["y"]
        ends = (
            F.when(level, a["x"]).otherwise(_x_at(e, F.greatest(low, F.least(a["y"], b["y"])))),
            F.when(level, b["x"]).otherwise(_x_at(e, F.least(high, F.greatest(a["y"], b["y"])))),
        )
        first = F.floor(F.least(*ends) / w - r / 2 - 0.5)
        return F.sequence(first.cast("bigint"), F.ceil(F.greatest(*ends) / w - r / 2 + 0.5).cast("bigint"))

    near = F.filter(_outline_edges(F.col("xy")), lambda e: (F.greatest(e["a"]["y"], e["b"]["y"]) >= low) & (F.least(e["a"]["y"], e["b"]["y"]) <= high))
    strip = F.transform("xy", lambda ring: G.clip_ring(ring, G.half_planes((0, 1, high), (0, -1, -low))))
    rows = _cell_rows(polys, key_cols, s, partitions).select(
        *key_cols, "cell_r", strip.alias("_strip"), _centre_crossings(y).alias("_xs"),
        F.array_distinct(F.flatten(F.transform(near, reached))).alias("_edge"),
    )

    def run(x, i):
        """Centres between crossing i and the next one, if the stretch between them is inside."""
        first, last = F.ceil(x / w - r / 2).cast("bigint"), F.floor(F.get("_xs", i + 1) / w - r / 2).cast("bigint")
        return F.when((i % 2 == 0) & (last >= first), F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    inner = F.array_except(F.flatten(F.transform("_xs", run)), F.col("_edge"))
    tagged = F.concat(*(F.transform(qs, lambda q: F.struct(q.alias("q"), F.lit(cut).alias("cut"))) for qs, cut in ((F.col("_edge"), True), (inner, False))))
    cells = rows.select(*key_cols, "cell_r", "_strip", F.explode(tagged).alias("_c"))

    centre = G.cell_center(F.col("_c.q"), r, s)
    moved = lambda ring: F.transform(ring, lambda p: F.struct((p["x"] - centre["x"]).alias("x"), (p["y"] - centre["y"]).alias("y")))
    parts = F.transform("_strip", lambda ring: G.clip_ring(moved(ring), G.cell_planes(s)))
    sizes = F.transform(parts, lambda part: F.struct(G.clipped_area(part).alias("area"), G.clipped_length(part).alias("length")))
    # The outline comes first and adds area, holes take it away.
    summed = F.aggregate(
        sizes, F.struct(F.lit(None).cast("double").alias("area"), F.lit(0.0).alias("length")),
        lambda total, part: F.struct(
            F.coalesce(total["area"] - part["area"], part["area"]).alias("area"), (total["length"] + part["length"]).alias("length")
        ),
    )
    full = F.struct(F.lit(G.cell_area(s)).alias("area"), F.lit(6 * s).alias("length"))
    measured = cells.select(*key_cols, F.col("_c.q").alias("cell_q"), "cell_r", F.explode(F.array(F.when(F.col("_c.cut"), summed).otherwise(full))).alias("_m"))
    area, slack = F.col("_m.area"), F.col("_m.length") * rounding_m
    return measured.where(area > slack).select(
        *key_cols, "cell_q", "cell_r", area.alias("shared_m2"), (area >= F.lit(G.cell_area(s)) - slack).alias("whole")
    )


def current_outlines(areas: DataFrame, edition: str = CURRENT_EDITION) -> DataFrame:
    """Valid outlines of one edition on the plane (postcode, xy), stored once for several uses."""
    return cut_lineage(valid_polygons(areas.where(F.col("edition") == edition)).select("postcode", "xy"))


def covering_cells(outlines: DataFrame, resolution: float = G.DEFAULT_CELL_EDGE_M) -> DataFrame:
    """Cells of each postcode in the modes ``cover`` and ``contain``: (postcode, mode, cell_q, cell_r)."""
    modes = F.when(F.col("whole"), F.array(F.lit("cover"), F.lit("contain"))).otherwise(F.array(F.lit("cover")))
    return shared_areas(outlines, ["postcode"], resolution).select("postcode", F.explode(modes).alias("mode"), "cell_q", "cell_r")


def cell_losses(outlines: DataFrame, cells: DataFrame, resolution: float = G.DEFAULT_CELL_EDGE_M) -> DataFrame:
    """What each postcode's cells miss of its outline: (postcode, cells, outside_cells, area_m2, lost_m2).

    ``outside_cells`` share no area with the outline. ``lost_m2`` is the part of the outline in none of its cells.
    """
    shared = shared_areas(outlines, ["postcode"], resolution).select("postcode", "cell_q", "cell_r", "shared_m2")
    found = cells.select("postcode", "cell_q", "cell_r").join(shared, ["postcode", "cell_q", "cell_r"], "left")
    sums = found.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("shared_m2").isNull()).alias("outside_cells"),
        F.coalesce(F.sum("shared_m2"), F.lit(0.0)).alias("_in"),
    )
    area = outlines.select("postcode", G.polygon_area(F.col("xy")).alias("area_m2"))
    return sums.join(area, "postcode").select(
        "postcode", "cells", "outside_cells", "area_m2", F.greatest(F.lit(0.0), F.col("area_m2") - F.col("_in")).alias("lost_m2")
    )


def compare_cell_sizes(outlines: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """For each cell edge in metres: cells, postcodes too small to hold a cell's centre, and the share of area lost.

    A postcode is too small if its only cell is that of its first vertex and that cell's centre lies outside.
    """
    def summary(size):
        cells = cut_lineage(polygons_to_cells(outlines, ["postcode"], size))
        at = G.cell_center(F.col("cell_q"), F.col("cell_r"), float(size))
        alone = cells.groupBy("postcode").agg(F.count(F.lit(1)).alias("n"), F.any_value("cell_q").alias("cell_q"), F.any_value("cell_r").alias("cell_r"))
        small = alone.where("n = 1").join(outlines, "postcode").select(
            F.count_if(~G.point_in_polygon(F.col("xy"), at["x"], at["y"])).alias("too_small")
        )
        listed = cells.groupBy("cell_q", "cell_r").agg(F.count(F.lit(1)).alias("n")).agg(
            F.count(F.lit(1)).alias("cells"), F.count_if(F.col("n") > 1).alias("shared_cells")
        )
        lost = cell_losses(outlines, cells, size).agg(
            F.count(F.lit(1)).alias("postcodes"), F.max("cells").alias("max_cells"), (F.sum("lost_m2") / F.sum("area_m2")).alias("lost_share")
        )
        one_row_each = lost.withColumn("k", F.lit(size)).join(listed.withColumn("k", F.lit(size)), "k").join(small.withColumn("k", F.lit(size)), "k")
        return one_row_each.where("postcodes > 0").select(
            F.col("k").alias("resolution_m"), "postcodes", "cells", "max_cells", "too_small", "shared_cells", "lost_share"
        )

    return functools.reduce(DataFrame.unionByName, map(summary, sizes))


def spatial_checks(outlines: DataFrame, cells: DataFrame, totals: DataFrame, spread: DataFrame, rounding: float = 1e-9) -> DataFrame:
    """Per postcode with cells: do they lie on its outline, how much area do they lose, and is its capacity conserved?

    ``totals`` holds (postcode, total_kw) and ``spread`` the capacity_kw of each cell. The job that reads the result
    fails if a cell shares no area with its outline, or if a postcode's cells don't sum to its total.
    """
    sums = spread.groupBy("postcode").agg(F.sum("capacity_kw").alias("spread_kw"))
    found = cell_losses(outlines, cells).join(totals, "postcode", "left").join(sums, "postcode", "left")
    off = F.coalesce(F.abs(F.col("spread_kw") - F.col("total_kw")), F.when(F.col("total_kw").isNull(), 0.0).otherwise(F.abs("total_kw")))
    fail = lambda wrong, text, name: F.when(wrong, F.raise_error(F.concat(F.lit("postcode "), "postcode", F.lit(text)))).otherwise(F.col(name)).alias(name)
    return found.select(
        "postcode", "cells", fail(F.col("outside_cells") > 0, ": a cell lies off its outline", "outside_cells"),
        (F.col("area_m2") / 1e6).alias("area_km2"), (F.col("lost_m2") / F.col("area_m2")).alias("lost_share"), "total_kw",
        fail(off > rounding * F.greatest(F.lit(1.0), F.abs("total_kw")), ": its cells don't sum to its total", "spread_kw"),
    )


def postcode_cells(
    areas: DataFrame, resolution: float = G.DEFAULT_CELL_EDGE_M, mode: str = "center", edition: str = CURRENT_EDITION
) -> DataFrame:
    """Cells of each valid postal-area polygon of one edition."""
    return cut_lineage(polygons_to_cells(current_outlines(areas, edition), ["postcode"], resolution, mode))


# --- points to regions ---------------------------------------------------------------------

def region_tiles(regions: DataFrame, tile: float = REGION_TILE_M) -> DataFrame:
    """Region polygons keyed by every coarse tile their bounding box touches."""
    polys = cut_lineage(
        polygon_rings(regions).where(F.col("reason").isNull()).withColumn("xy", G.project_rings(F.col("rings")))
    )
    xmin, xmax, ymin, ymax = _bbox(F.col("xy"))
    t = F.lit(tile)
    return polys.select(
        "network_region", "xy",
        F.explode(F.sequence(F.floor(xmin / t).cast("bigint"), F.floor(xmax / t).cast("bigint"))).alias("tx"),
        F.floor(ymin / t).cast("bigint").alias("_ty0"), F.floor(ymax / t).cast("bigint").alias("_ty1"),
    ).select("network_region", "xy", "tx", F.explode(F.sequence("_ty0", "_ty1")).alias("ty"))


def assign_regions(
    points: DataFrame, keys: list[str], x: str, y: str, regions: DataFrame, tile: float = REGION_TILE_M
) -> DataFrame:
    """Adds ``network_region``: the region polygon holding the planar point (x, y) of each key.

    ``keys`` identify a point. A point on a shared border (or inside two
    overlapping outlines) goes to the smaller region code; a point in no
    outline gets null. Every input row is kept.
    """
    tiles = region_tiles(regions, tile)
    t = F.lit(tile)
    keyed = points.withColumn("tx", F.floor(F.col(x) / t).cast("bigint")).withColumn(
        "ty", F.floor(F.col(y) / t).cast("bigint")
    )
    hits = keyed.select(*keys, "tx", "ty", x, y).join(tiles, ["tx", "ty"]).where(
        G.point_in_or_on_polygon(F.col("xy"), F.col(x), F.col(y))
    ).groupBy(*keys).agg(F.min("network_region").alias("network_region"))
    return points.join(hits, keys, "left")


def cell_regions(cells: DataFrame, regions: DataFrame, resolution: float = G.DEFAULT_CELL_EDGE_M) -> DataFrame:
    """Distinct cells with the region holding their centre (null when none)."""
    d = cells.select("cell_q", "cell_r").distinct()
    c = G.cell_center(F.col("cell_q"), F.col("cell_r"), resolution)
    d = d.withColumn("_x", c["x"]).withColumn("_y", c["y"])
    return assign_regions(d, ["cell_q", "cell_r"], "_x", "_y", regions).select("cell_q", "cell_r", "network_region")


def points_in_polygons(points: DataFrame, x: str, y: str, polygons: DataFrame, tile: float = REGION_TILE_M) -> DataFrame:
    """All pairs of a planar point (x, y) and a polygon of ``polygons`` (xy and others) that holds it.

    Outlines may overlap, so a point can have several. Both sides meet on the coarse tiles that an outline's
    bounding box touches, and only those pairs are tested.
    """
    xmin, xmax, ymin, ymax = _bbox(F.col("xy"))
    span = lambda low, high: F.explode(F.sequence(F.floor(low / tile).cast("bigint"), F.floor(high / tile).cast("bigint")))
    tiles = polygons.withColumns({"_ylow": ymin, "_yhigh": ymax}).withColumn("_tx", span(xmin, xmax))
    tiles = tiles.withColumn("_ty", span(F.col("_ylow"), F.col("_yhigh"))).drop("_ylow", "_yhigh")
    keyed = points.withColumns({f"_t{c}": F.floor(F.col(v) / tile).cast("bigint") for c, v in (("x", x), ("y", y))})
    return keyed.join(tiles, ["_tx", "_ty"]).where(G.point_in_polygon(F.col("xy"), F.col(x), F.col(y))).drop("_tx", "_ty", "xy")


def edition_crosswalk(areas: DataFrame, blocks: DataFrame, totals: DataFrame, old: str = "2016", new: str = CURRENT_EDITION) -> DataFrame:
    """Move each postcode's ``total_kw`` from its old outline to the new outlines, in proportion to dwellings.

    Returns (postcode_{old}, postcode_{new}, share, capacity_kw), with a row for each new postcode that gets a part. A
    postcode whose outline did not change keeps its total, and so does one without dwellings in any new outline; if
    it has no valid new outline itself, that part has no new postcode. Each old postcode's parts sum to its total.
    """
    valid = cut_lineage(valid_polygons(areas.where(F.col("edition").isin(old, new))).select("postcode", "edition", "geometry", "xy"))
    before = valid.where(F.col("edition") == old).select(F.col("postcode").alias("p"), "geometry", "xy")
    after = valid.where(F.col("edition") == new).select(F.col("postcode").alias("q"), F.col("geometry").alias("new_geometry"), "xy")
    kept = F.coalesce(F.col("geometry") == F.col("new_geometry"), F.lit(False))
    moved = before.drop("xy").join(after.drop("xy"), F.col("p") == F.col("q"), "left").select("p", "q", kept.alias("kept"))
    moved = moved.join(totals.select(F.col("postcode").alias("p"), "total_kw"), "p")

    at = G.albers(F.col("lon"), F.col("lat"))
    points = blocks.where("dwellings > 0").select("block_id", "dwellings", at["x"].alias("x"), at["y"].alias("y"))
    changed = before.join(moved.where(~F.col("kept")).select("p"), "p", "left_semi").select("p", "xy")
    inside = points_in_polygons(points_in_polygons(points, "x", "y", changed), "x", "y", after.select(F.col("q").alias("part"), "xy"))
    weights = inside.groupBy("p", "part").agg(F.sum("dwellings").cast("double").alias("weight"))
    weights = weights.join(weights.groupBy("p").agg(F.sum("weight").alias("every")), "p").select("p", "part", (F.col("weight") / F.col("every")).alias("part_share"))
    share = F.coalesce("part_share", F.lit(1.0))
    return moved.join(weights, "p", "left").select(
        F.col("p").alias(f"postcode_{old}"),
        F.when(F.col("part_share").isNull(), F.col("q")).otherwise(F.col("part")).alias(f"postcode_{new}"),
        share.alias("share"),
        (F.col("total_kw") * share).alias("capacity_kw"),
    )


# --- interpolation -------------------------------------------------------------------------

def cell_weights(cells: DataFrame, blocks: DataFrame, resolution: float = G.DEFAULT_CELL_EDGE_M) -> DataFrame:
    """Dwelling weight of each (postcode, cell): dwellings of the postcode's blocks in that cell.

    A postcode whose weights sum to 0 gives each of its cells weight 1.
    """
    p = G.albers(F.col("lon"), F.col("lat"))
    located = blocks.where(F.col("postcode").isNotNull() & F.col("dwellings").isNotNull()).select(
        "postcode", "dwellings", G.cell_of_point(p["x"], p["y"], resolution).alias("_c")
    )
    per_cell = located.groupBy("postcode", F.col("_c.q").alias("cell_q"), F.col("_c.r").alias("cell_r")).agg(
        F.sum("dwellings").cast("double").alias("_w")
    )
    w = cells.select("postcode", "cell_q", "cell_r").join(per_cell, ["postcode", "cell_q", "cell_r"], "left")
    w = w.withColumn("_w", F.coalesce("_w", F.lit(0.0)))
    totals = w.groupBy("postcode").agg(F.sum("_w").alias("_tot"))
    return w.join(totals, "postcode").select(
        "postcode", "cell_q", "cell_r",
        F.when(F.col("_tot") > 0, F.col("_w")).otherwise(F.lit(1.0)).alias("weight"),
    )


def areal_interpolate(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Spread each postcode's ``total_kw`` over its cells in proportion to weight (total conserved)."""
    sums = weights.groupBy("postcode").agg(F.sum("weight").alias("_ws"))
    j = weights.join(sums, "postcode").join(totals, "postcode")
    return j.select(
        "postcode", "cell_q", "cell_r", "weight",
        (F.col("total_kw") * F.col("weight") / F.col("_ws")).alias("capacity_kw"),
    )


def allocate_to_regions(interpolated: DataFrame, cell_region: DataFrame) -> DataFrame:
    """Postcode-grain cell capacity summed to market regions (null for cells outside all)."""
    j = interpolated.join(cell_region, ["cell_q", "cell_r"], "left")
    return j.groupBy("network_region").agg(
        F.sum("capacity_kw").alias("capacity_kw"),
        F.count_distinct("cell_q", "cell_r").alias("cells"),
    )


def postcode_region_share(interpolated: DataFrame, cell_region: DataFrame) -> DataFrame:
    """How each postcode's interpolated capacity divides among regions."""
    j = interpolated.join(cell_region, ["cell_q", "cell_r"], "left")
    g = j.groupBy("postcode", "network_region").agg(
        F.sum("capacity_kw").alias("capacity_kw"), F.count(F.lit(1)).alias("cells")
    )
    tot = g.groupBy("postcode").agg(F.sum("capacity_kw").alias("_t"))
    return g.join(tot, "postcode").select(
        "postcode", "network_region", "capacity_kw", "cells",
        F.when(F.col("_t") != 0, F.col("capacity_kw") / F.col("_t")).alias("share"),
    )


# --- grid hierarchy ------------------------------------------------------------------------

def rollup_cells(cell_values: DataFrame, levels: int = 3, value: str = "capacity_kw") -> DataFrame:
    """Cell values summed to levels 0..``levels``; each level from the one below."""
    cur = cell_values.groupBy("cell_q", "cell_r").agg(F.sum(value).alias(value)).withColumn("level", F.lit(0))
    out = cur
    for lvl in range(1, levels + 1):
        p = G.parent_cell(F.col("cell_q"), F.col("cell_r"))
        cur = cur.select(p["q"].alias("cell_q"), p["r"].alias("cell_r"), value).groupBy("cell_q", "cell_r").agg(
            F.sum(value).alias(value)
        ).withColumn("level", F.lit(lvl))
        out = out.unionByName(cur)
    return out.select(F.col("level").cast("int").alias("level"), "cell_q", "cell_r", value)


def compact_cells(cells: DataFrame) -> DataFrame:
    """Replace complete sets of seven sibling cells by their parent, level by level.

    Each pass groups (postcode, parent) and promotes parents whose seven
    children are all present; passes stop once a level promotes nothing.
    """
    cur = cells.select("postcode", "cell_q", "cell_r").distinct().withColumn("level", F.lit(0))
    done = None
    for lvl in itertools.count():
        p = G.parent_cell(F.col("cell_q"), F.col("cell_r"))
        with_parent = cur.withColumn("_pq", p["q"]).withColumn("_pr", p["r"])
        counts = with_parent.groupBy("postcode", "_pq", "_pr").agg(F.count(F.lit(1)).alias("_n"))
        full = counts.where(F.col("_n") == 7).select("postcode", "_pq", "_pr")
        full = full.cache()
        if full.isEmpty():
            full.unpersist()
            break
        kept = with_parent.join(full, ["postcode", "_pq", "_pr"], "left_anti").select("postcode", "level", "cell_q", "cell_r")
        done = kept if done is None else done.unionByName(kept)
        cur = full.select("postcode", F.lit(lvl + 1).alias("level"), F.col("_pq").alias("cell_q"), F.col("_pr").alias("cell_r"))
    final = cur.select("postcode", "level", "cell_q", "cell_r")
    out = final if done is None else done.unionByName(final)
    return out.select("postcode", F.col("level").cast("int").alias("level"), "cell_q", "cell_r")


def expand_to_level0(compacted: DataFrame) -> DataFrame:
    """Level-0 descendants of compacted cells (inverse of :func:`compact_cells`).

    The parent map sends (q, r) to ((3q + r) / 7, (2r - q) / 7) rounded; its
    exact inverse sends (Q, R) to (2Q - R, Q + 3R), the central child. The
    other children lie within two steps of it, so the 25 nearby candidates
    are tested against the parent map. Other columns stay with the cells.
    """
    extra = [c for c in compacted.columns if c not in ("postcode", "level", "cell_q", "cell_r")]
    cur = compacted
    while True:
        top = cur.agg(F.max("level")).first()[0]
        if top is None or top == 0:
            return cur
        hi = cur.where(F.col("level") == top)
        lo = cur.where(F.col("level") < top)
        # Scaled centre of parent (Q, R) in child coordinates: (2Q - R, Q + 3R) inverts (3q + r, 2r - q) / 7.
        base_q = F.lit(2) * F.col("cell_q") - F.col("cell_r")
        base_r = F.col("cell_q") + F.lit(3) * F.col("cell_r")
        offs = F.array(*[F.struct(F.lit(dq).alias("dq"), F.lit(dr).alias("dr")) for dq in range(-2, 3) for dr in range(-2, 3)])
        cand = hi.select(
            *extra, "postcode", "level", F.col("cell_q").alias("_Q"), F.col("cell_r").alias("_R"),
            base_q.alias("_bq"), base_r.alias("_br"), F.explode(offs).alias("_o"),
        ).select(
            *extra, "postcode", "level", "_Q", "_R",
            (F.col("_bq") + F.col("_o.dq")).alias("cell_q"), (F.col("_br") + F.col("_o.dr")).alias("cell_r"),
        )
        p = G.parent_cell(F.col("cell_q"), F.col("cell_r"))
        kids = cand.where((p["q"] == F.col("_Q")) & (p["r"] == F.col("_R"))).select(
            *extra, "postcode", (F.col("level") - 1).alias("level"), "cell_q", "cell_r"
        )
        cur = lo.unionByName(kids)

