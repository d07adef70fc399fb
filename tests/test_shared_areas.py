"""Area shared by outlines and cells: exact amounts, contact without overlap, holes, and the checks built on it."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from gridlake.operators import spatial
from gridlake.plans import places

EDGE = 100.0


def corners(q, r, size=EDGE):
    """Closed ring of a cell, or of a smaller hexagon with the same centre."""
    x, y = EDGE * math.sqrt(3) * (q + r / 2), 1.5 * EDGE * r
    ring = [(x + size * math.cos(math.radians(60 * k - 30)), y + size * math.sin(math.radians(60 * k - 30))) for k in range(6)]
    return [*ring, ring[0]]


def outlines(spark, shapes):
    return spark.createDataFrame(list(shapes.items()), "postcode string, xy array<array<struct<x:double,y:double>>>")


def widths(rings, ys):
    """Sorted crossings of horizontal lines with the rings, for each line."""
    edges = [(a, b) for ring in rings for a, b in zip(ring, ring[1:])]
    return [sorted((b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in edges if (a[1] > y) != (b[1] > y)) for y in ys]


def overlap(rings, cell):
    """Area by summing what many thin lines have in common."""
    low, high = min(p[1] for p in cell), max(p[1] for p in cell)
    ys = low + (np.arange(300) + 0.5) * (high - low) / 300
    total = 0.0
    for own, other in zip(widths(rings, ys), widths([cell], ys)):
        total += sum(max(0.0, min(b, other[1]) - max(a, other[0])) for a, b in zip(own[::2], own[1::2]))
    return total * (high - low) / 300


def test_areas_match_a_sum_over_lines(spark):
    rng = np.random.default_rng(3)
    shapes = {}
    for name, (x, y), radius in (("star", (-40.0, 900.0), 420), ("speck", (12.0, -3.0), 6), ("thin", (5000.0, -200.0), 300)):
        angles = np.sort(rng.uniform(0, 2 * np.pi, 25))
        reach = rng.uniform(0.4, 1, 25) * radius
        ring = [(float(x + d * np.cos(a)), float(y + d * np.sin(a) * (0.05 if name == "thin" else 1))) for a, d in zip(angles, reach)]
        shapes[name] = [[*ring, ring[0]]]
    shapes["star"].append([(-100.0, 850.0), (60.0, 870.0), (-30.0, 990.0), (-100.0, 850.0)])
    got = {(r.postcode, r.cell_q, r.cell_r): r for r in spatial.shared_areas(outlines(spark, shapes), ["postcode"], EDGE).collect()}
    full = 1.5 * math.sqrt(3) * EDGE**2
    seen = 0
    for name, rings in shapes.items():
        r0 = round(np.mean([p[1] for p in rings[0]]) / 150)
        q0 = round(np.mean([p[0] for p in rings[0]]) / (EDGE * math.sqrt(3)) - r0 / 2)
        for q, r in ((q, r) for q in range(q0 - 6, q0 + 7) for r in range(r0 - 5, r0 + 6)):
            want = overlap(rings, corners(q, r))
            row = got.get((name, q, r))
            assert (row.shared_m2 if row else 0) == pytest.approx(want, abs=full * 1e-3)
            if row:
                assert row.whole == (row.shared_m2 > full * (1 - 1e-9))
                seen += 1
    assert seen == len(got) and any(r.whole for r in got.values())


def test_contact_is_not_overlap(spark):
    around = [(1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)]
    wide = [(-400.0, -400.0), (400.0, -400.0), (400.0, 400.0), (-400.0, 400.0), (-400.0, -400.0)]
    shapes = {
        "cell": [corners(0, 0)],  # touches six neighbours along an edge
        "far": [corners(40000, 40000)],  # the same, where coordinates are large
        "corner": [[corners(0, 0)[0], *((x + 20, y) for x, y in corners(0, 0)[0:1]), (corners(0, 0)[0][0] + 20, corners(0, 0)[0][1] + 5), corners(0, 0)[0]]],
        "hole": [wide, corners(0, 0)],
        "pinhole": [wide, corners(0, 0, 1.0)],
    }
    rows = spatial.covering_cells(outlines(spark, shapes), EDGE).collect()
    found = {(p, m): {(r.cell_q, r.cell_r) for r in rows if (r.postcode, r.mode) == (p, m)} for p in shapes for m in ("cover", "contain")}
    assert len(rows) == sum(map(len, found.values()))
    assert found["cell", "cover"] == found["cell", "contain"] == {(0, 0)}
    assert found["far", "cover"] == found["far", "contain"] == {(40000, 40000)}
    assert (0, 0) not in found["corner", "cover"] and found["corner", "cover"] and not found["corner", "contain"]
    assert (0, 0) not in found["hole", "cover"] and set(around) <= found["hole", "contain"]
    assert (0, 0) in found["pinhole", "cover"] - found["pinhole", "contain"]


def test_no_outlines_give_no_rows(spark):
    none = outlines(spark, {"a": [corners(0, 0)]}).where("postcode = 'b'")
    assert spatial.covering_cells(none).count() == 0
    assert spatial.compare_cell_sizes(none, (5000, 100)).count() == 0


def test_checks_fail_on_a_stray_cell_or_a_lost_total(spark):
    shapes = outlines(spark, {"a": [corners(0, 0, 4000.0)], "b": [corners(0, 0, 2.0)]})
    cells = lambda *rows: spark.createDataFrame(rows, "postcode string, cell_q long, cell_r long")
    totals = spark.createDataFrame([("a", 10.0)], "postcode string, total_kw double")
    spread = lambda kw: spark.createDataFrame([("a", 4.0), ("a", kw)], "postcode string, capacity_kw double")
    good = {r.postcode: r for r in spatial.spatial_checks(shapes, cells(("a", 0, 0), ("b", 0, 0)), totals, spread(6.0)).collect()}
    assert good["a"].lost_share == pytest.approx(0, abs=1e-9) and (good["a"].spread_kw, good["b"].spread_kw) == (10, None)
    with pytest.raises(PySparkException, match="off its outline"):
        spatial.spatial_checks(shapes, cells(("a", 0, 0), ("b", 3, 0)), totals, spread(6.0)).collect()
    with pytest.raises(PySparkException, match="sum to its total"):
        spatial.spatial_checks(shapes, cells(("a", 0, 0)), totals, spread(5.0)).collect()


def test_sizes_compare_the_same_postcodes(spark, folder):
    rows = sorted(places.cell_size_comparison(spark, folder).collect())
    assert [r.resolution_m for r in rows] == [1250, 2500, 5000, 10000] and len({r.postcodes for r in rows}) == 1
    assert all(0 <= r.lost_share <= 1 for r in rows) and rows[0].lost_share < rows[-1].lost_share
    checks = places.spatial_checks(spark, folder).collect()
    lost = sum(r.lost_share * r.area_km2 for r in checks) / sum(r.area_km2 for r in checks)
    assert lost == pytest.approx(rows[2].lost_share) and sum(r.cells for r in checks) >= rows[2].cells
