"""Regression by region against a direct solution, and capacity moved between outline editions."""

from __future__ import annotations

import numpy as np
import pytest

from gridlake.operators.regression import least_squares
from gridlake.operators.spatial import edition_crosswalk
from gridlake.plans import places


def test_least_squares_match_a_direct_solution(spark):
    rng, rows, want = np.random.default_rng(1), [], {}
    for group, n in (("A", 400), ("B", 4), ("few", 3), ("constant", 50), ("dependent", 50)):
        x = rng.normal([25, 9000], [5, 40], (n, 2))
        if group == "constant":
            x[:, 0] = 0.1
        if group == "dependent":
            x[:, 1] = 3 * x[:, 0] - 7
        y = 100 + x @ [2.5, -0.3] + rng.normal(0, 1, n)
        rows += [(group, *map(float, (*a, b))) for a, b in zip(x, y)]
        known = group in ("A", "B")
        want[group] = (n, np.linalg.lstsq(np.column_stack([np.ones(n), x]), y, rcond=None)[0] if known else [None] * 3)
    rows += [("A", None, 1.0, 1.0), ("A", 1.0, 1.0, None), ("few", 1.0, 2.0, None)]
    want["few"] = (3, np.linalg.lstsq(np.array([[1, *r[1:3]] for r in rows if r[0] == "few"][:3]), [r[3] for r in rows if r[0] == "few"][:3], rcond=None)[0])
    got = least_squares(spark.createDataFrame(rows, "region string, a double, b double, y double").repartition(4), "region", "y", ["a", "b"]).collect()
    for group, (n, values) in want.items():
        found = {r["term"]: r["coefficient"] for r in got if r["region"] == group}
        assert {r["days"] for r in got if r["region"] == group} == {n}
        assert [found[t] for t in ("intercept", "a", "b")] == ([None] * 3 if values[0] is None else pytest.approx(list(values), rel=1e-4)), group


def square(x, y, size=1.0):
    """A made-up outline in degrees."""
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return "POLYGON ((" + ", ".join(f"{a} {b}" for a, b in corners) + "))"


def test_capacity_follows_the_dwellings(spark):
    areas = [
        ("1", "2016", square(140, -30)), ("1", "2021", square(140, -30, 0.5)), ("2", "2021", square(140.4, -30, 0.6)),
        ("3", "2016", square(145, -30)), ("3", "2021", square(145, -30)), ("4", "2016", square(147, -30)), ("5", "2016", square(149, -30)),
        ("5", "2021", square(149.5, -30)), ("6", "2016", None), ("7", "2016", square(151, -30)),
    ]
    blocks = [(1, "9", 140.2, -29.8, 30), (2, None, 140.45, -29.8, 10), (3, "1", 140.8, -29.8, 60), (4, "1", 140.2, -29.2, 99), (5, "1", 140.3, -29.8, None), (6, "3", 145.5, -29.5, 7)]
    totals = [(p, 100.0 * int(p)) for p in "1234568"]
    got = edition_crosswalk(
        spark.createDataFrame(areas, "postcode string, edition string, geometry string"),
        spark.createDataFrame(blocks, "block_id long, postcode string, lon double, lat double, dwellings long"),
        spark.createDataFrame(totals, "postcode string, total_kw double"),
    )
    # Block 2 lies in both new outlines that overlap, and block 4 in none.
    want = {("1", "1"): 40 / 110, ("1", "2"): 70 / 110, ("3", "3"): 1, ("4", None): 1, ("5", "5"): 1}
    rows = got.collect()
    assert {(r["postcode_2016"], r["postcode_2021"]): r["share"] for r in rows} == pytest.approx(want)
    assert all(r["capacity_kw"] == pytest.approx(r["share"] * 100 * int(r["postcode_2016"])) for r in rows)


def test_every_postcode_keeps_its_total(spark, folder):
    moved = places.edition_crosswalk(spark, folder).groupBy("postcode_2016").sum("capacity_kw", "share").collect()
    totals = {r["postcode"]: r["total_kw"] for r in places.capacity.solar_totals(places.postcode_capacity(spark, folder)).collect()}
    assert moved and all(r[1] == pytest.approx(totals[r[0]]) and r[2] == pytest.approx(1) for r in moved)
