"""Spatial laws: validity reasons, planar area, cells against brute force, conservation, hierarchy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.functions import geometry as G
from gridlake.operators import capacity, spatial
from gridlake.sources.tables import read_table


OUTLINES = [
    (None, "null"),
    ("POLYGON EMPTY", "empty"),
    ("POLYGON ((1 1, 2 x, 1 1))", "unparseable"),
    ("POINT (1 1)", "unparseable"),
    ("POLYGON ((0 0, 1 0, 1 1, 0 1))", "open_ring"),
    ("POLYGON ((0 0, 1 0, 0 0))", "too_few_points"),
    ("POLYGON ((0 0, 1 1, 2 2, 0 0))", "zero_area"),
    ("POLYGON ((0 0, 2 2, 2 0, 0 1, 0 0))", "self_intersection"),
    ("POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))", "self_intersection"),  # its halves cancel out, but enclose an area
    ("POLYGON ((0 0, 1 1, 2 2, 2 0, 1 1, 0 2, 0 0))", "self_intersection"),  # two loops that meet at a vertex, likewise
    ("POLYGON ((0 0, 2 0, 1 0, 0 0))", "zero_area"),
    ("POLYGON ((150.1 -33.1, 150.2 -33.2, 150.3 -33.3, 150.1 -33.1))", "zero_area"),
    ("POLYGON ((0 0, 1 0, 1 1, 1 0, 0 0))", "zero_area"),  # there and back along the same way
    ("POLYGON ((150 -33, 150.0000005 -33, 150 -33.0000005, 150 -33))", None),  # a few centimetres wide
    ("POLYGON\n((0 0,\t1 0,\n1\t1, 0 1,\r\n0 0))", None),
    ("polygon((0 0, 1 0, 1 1, 1 1, 0 1, 0 0))", None),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", None),
    # The hole leaves the outline through its own corners, which lie on the edge.
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 4 1, 5 2, 4 3, 1 3, 1 1))", "self_intersection"),
    # It touches the edge with a corner, or runs along it, and stays inside.
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 4 2, 1 3, 1 1))", None),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 4 1, 4 3, 1 3, 1 1))", None),
]


def test_validity_reasons(spark):
    rows = [(str(i), "2021", wkt) for i, (wkt, _) in enumerate(OUTLINES)]
    found = spatial.polygon_validity(spark.createDataFrame(rows, "postcode string, edition string, geometry string")).collect()
    assert len(found) == len(rows)
    for row in found:
        wkt, reason = OUTLINES[int(row.postcode)]
        assert (row.reason, row.valid) == (reason, reason is None), wkt


def _albers_np(lon, lat):
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = np.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * np.log((1 - e * s) / (1 + e * s)))

    def m(phi):
        return np.cos(phi) / np.sqrt(1 - e2 * np.sin(phi) ** 2)

    p1, p2 = np.radians(-18.0), np.radians(-36.0)
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho0 = a * np.sqrt(c - n * q(0.0)) / n
    rho = a * np.sqrt(c - n * q(np.radians(lat))) / n
    th = n * np.radians(np.asarray(lon) - 132.0)
    return rho * np.sin(th), rho0 - rho * np.cos(th)


def test_area_matches_independent_projection_and_subtracts_holes(spark):
    wkt = "POLYGON ((150 -33, 150.1 -33, 150.1 -33.1, 150 -33.1, 150 -33), (150.02 -33.02, 150.04 -33.02, 150.04 -33.04, 150.02 -33.04, 150.02 -33.02))"
    df = spark.createDataFrame([("2000", "2021", wkt)], "postcode string, edition string, geometry string")
    got = spatial.polygon_area(df).first().area_km2

    def ring_area(pts):
        x, y = _albers_np([p[0] for p in pts], [p[1] for p in pts])
        return abs(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])) / 2

    outer = [(150, -33), (150.1, -33), (150.1, -33.1), (150, -33.1), (150, -33)]
    hole = [(150.02, -33.02), (150.04, -33.02), (150.04, -33.04), (150.02, -33.04), (150.02, -33.02)]
    assert got == pytest.approx((ring_area(outer) - ring_area(hole)) / 1e6, rel=1e-9)


def test_scanline_cells_equal_brute_force_centre_test(spark, folder):
    areas = read_table(spark, folder, "postcode_areas")
    polys = spatial.valid_polygons(areas.where(F.col("edition") == "2021")).select("postcode", "xy")
    fast = {(r.postcode, r.cell_q, r.cell_r) for r in spatial.postcode_cells(areas).collect()}
    s = G.DEFAULT_CELL_EDGE_M
    # Brute force: every cell of the bounding box, centre tested by ray casting.
    xs = F.transform(F.col("xy")[0], lambda p: p["x"])
    ys = F.transform(F.col("xy")[0], lambda p: p["y"])
    box = polys.select(
        "postcode", "xy",
        F.explode(F.sequence(F.floor(F.array_min(ys) / (1.5 * s)) - 1, F.ceil(F.array_max(ys) / (1.5 * s)) + 1)).alias("r"),
        F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
    ).select("postcode", "xy", "r", F.explode(F.sequence(
        F.floor(F.col("x0") / (s * math.sqrt(3)) - F.col("r") / 2) - 2, F.ceil(F.col("x1") / (s * math.sqrt(3)) - F.col("r") / 2) + 2
    )).alias("q"))
    c = G.cell_center(F.col("q"), F.col("r"), s)
    inside = box.where(G.point_in_polygon(F.col("xy"), c["x"], c["y"]))
    slow = {(r.postcode, r.q, r.r) for r in inside.collect()}
    have_centre = {p for p, _, _ in slow}
    assert {k for k in fast if k[0] in have_centre} == slow
    # Polygons without any centre get exactly one cell (their first vertex's).
    others = [k for k in fast if k[0] not in have_centre]
    assert len(others) == len({k[0] for k in others})


def test_areal_interpolation_conserves_each_postcode_total(spark, folder):
    cap = capacity.postcode_capacity(read_table(spark, folder, "postcode_installs"))
    totals = capacity.solar_totals(cap)
    cells = spatial.postcode_cells(read_table(spark, folder, "postcode_areas"))
    w = spatial.cell_weights(cells, read_table(spark, folder, "dwelling_blocks"))
    out = spatial.areal_interpolate(totals, w)
    per = out.groupBy("postcode").agg(F.sum("capacity_kw").alias("s")).join(totals, "postcode").collect()
    assert per and all(r.s == pytest.approx(r.total_kw, rel=1e-9, abs=1e-9) for r in per)


def test_parent_has_seven_children_and_compaction_round_trips(spark, folder):
    qs = [(q, r) for q in range(-30, 31) for r in range(-30, 31)]
    df = spark.createDataFrame(qs, "q bigint, r bigint")
    p = G.parent_cell(F.col("q"), F.col("r"))
    counts = df.select(p["q"].alias("pq"), p["r"].alias("pr")).groupBy("pq", "pr").count()
    interior = counts.where((F.abs("pq") < 3) & (F.abs("pr") < 3))
    assert {r["count"] for r in interior.collect()} == {7}
    cells = spatial.postcode_cells(read_table(spark, folder, "postcode_areas"))
    comp = spatial.compact_cells(cells)
    back = spatial.expand_to_level0(comp)
    a = sorted((r.postcode, r.cell_q, r.cell_r) for r in cells.select("postcode", "cell_q", "cell_r").collect())
    b = sorted((r.postcode, r.cell_q, r.cell_r) for r in back.select("postcode", "cell_q", "cell_r").collect())
    assert a == b


def test_rollup_levels_keep_the_total(spark, folder):
    cap = capacity.postcode_capacity(read_table(spark, folder, "postcode_installs"))
    cells = spatial.postcode_cells(read_table(spark, folder, "postcode_areas"))
    w = spatial.cell_weights(cells, read_table(spark, folder, "dwelling_blocks"))
    out = spatial.rollup_cells(spatial.areal_interpolate(capacity.solar_totals(cap), w))
    totals = {r.level: r.s for r in out.groupBy("level").agg(F.sum("capacity_kw").alias("s")).collect()}
    assert set(totals) == {0, 1, 2, 3}
    assert all(v == pytest.approx(totals[0], rel=1e-9) for v in totals.values())


def test_banded_self_intersection_equals_all_pairs_check(spark, folder):
    areas = read_table(spark, folder, "postcode_areas")
    got = {(r.postcode, r.edition): r.reason for r in spatial.polygon_validity(areas).collect()}
    rings = spatial.polygon_rings(areas)
    n = F.size("rings")
    pairwise = F.exists("rings", lambda r: G.ring_self_intersects(r)) | F.exists(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.exists(F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                           lambda j: F.when(j > n - 1, F.lit(False)).otherwise(G.rings_cross(F.col("rings")[i], F.col("rings")[j]))),
    )
    slow = rings.select("postcode", "edition", "reason", pairwise.alias("si")).collect()
    checked = 0
    for r in slow:
        if r.reason in (None, "self_intersection"):
            assert (got[(r.postcode, r.edition)] == "self_intersection") == bool(r.si)
            checked += 1
    assert checked > 0


def test_allocation_laws(spark, folder):
    from gridlake.plans import places

    alloc = places.allocate_to_regions(spark, folder)
    inter = places.areal_interpolate(spark, folder)
    total = inter.agg(F.sum("capacity_kw")).first()[0]
    assert alloc.agg(F.sum("capacity_kw")).first()[0] == pytest.approx(total, rel=1e-9)
    monthly = places.region_capacity_monthly(spark, folder)
    last = monthly.agg(F.max("month")).first()[0]
    at_last = {r.network_region: r.capacity_kw for r in monthly.where(F.col("month") == last).collect()}
    final = {r.network_region: r.capacity_kw for r in alloc.collect()}
    assert set(at_last) == set(final)
    assert all(at_last[k] == pytest.approx(final[k], rel=1e-9, abs=1e-6) for k in final)
    shares = places.postcode_region_share(spark, folder).groupBy("postcode").agg(F.sum("share").alias("s"))
    assert all(r.s is None or r.s == pytest.approx(1.0, rel=1e-9) for r in shares.collect())


def test_compacted_sets_hold_no_complete_sibling_group(spark, folder):
    cells = spatial.postcode_cells(read_table(spark, folder, "postcode_areas"))
    comp = spatial.compact_cells(cells)
    p = G.parent_cell(F.col("cell_q"), F.col("cell_r"))
    groups = comp.groupBy("postcode", "level", p["q"].alias("pq"), p["r"].alias("pr")).count()
    assert groups.where(F.col("count") >= 7).count() == 0


def test_contain_within_center_within_cover(spark, folder):
    areas = read_table(spark, folder, "postcode_areas")
    polys = spatial.valid_polygons(areas.where(F.col("edition") == "2021")).select("postcode", "xy")

    def cells(mode):
        return {(r.postcode, r.cell_q, r.cell_r) for r in spatial.polygons_to_cells(polys, ["postcode"], mode=mode).collect()}

    centre, cover, contain = cells("center"), cells("cover"), cells("contain")
    assert contain <= cover and contain
    # Centre cells of polygons holding a centre lie in the cover; the first-vertex fallback cell does too.
    assert centre <= cover


def test_suppression_per_capacity_recomputes_from_its_inputs(spark, folder):
    from gridlake.plans import places, series

    got = places.suppression_per_capacity(spark, folder).toPandas()
    sup = series.solar_suppression(spark, folder).toPandas()
    cap = places.region_capacity_monthly(spark, folder).toPandas()
    sup = sup[(sup.market_hour >= 10) & (sup.market_hour <= 15) & sup.suppression_mw.notna()].copy()
    sup["month"] = sup.market_date.map(lambda d: d.replace(day=1))
    want = sup.groupby(["network_region", "month"]).suppression_mw.agg(["mean", "count"]).reset_index()
    want = want.merge(cap, on=["network_region", "month"])
    m = got.merge(want, on=["network_region", "month"], how="outer", indicator=True)
    assert len(m) > 0 and (m["_merge"] == "both").all()
    assert np.allclose(m.mean_daytime_suppression_mw, m["mean"]) and (m.hours == m["count"]).all()
    ok = m.capacity_kw != 0
    assert np.allclose(m.suppression_per_mw[ok], m["mean"][ok] / (m.capacity_kw[ok] / 1000))
