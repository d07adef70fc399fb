"""Decoding of series responses, compared with a plain walk over the same nested data.

The responses are drawn at random from pieces made up for the tests: good and odd series names, gaps, repeated points,
and elements without results.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gridlake.operators import decode

SCHEMA = (
    "response_id bigint, dataset string, network_code string, resolution string, requested_at timestamp, "
    "data array<struct<metric:string, results:array<struct<name:string, data:array<struct<timestamp:string, value:double>>>>>>"
)
AREAS = ["ZA3", "ZB1", "gross_ZB1", "", " zc2"]
SOURCES = ["tidal", "wood|waste", "", "geo_thermal"]


def drawn_responses(count: int) -> list[tuple]:
    draw = random.Random(12)

    def name(metric: str) -> str:
        kind = draw.random()
        if kind < 0.15:
            return draw.choice(["noise", metric, f"x{metric}_ZA3|tidal", f"{metric}_ZA3"])
        return f"{metric}_{draw.choice(AREAS)}" + (f"|{draw.choice(SOURCES)}" if metric in ("power", "energy") else "")

    def points() -> list[dict]:
        return [{"timestamp": f"2031-07-0{draw.randint(1, 3)}T05:00:00", "value": draw.choice([None, draw.randint(1, 99) / 4])} for _ in range(draw.randint(0, 4))]

    rows = []
    for key in range(count):
        dataset = draw.choice(["power", "demand"])
        metrics = draw.choices(["power", "energy"] if dataset == "power" else ["demand", "demand_gross"], k=draw.randint(0, 3))
        data = [{"metric": m, "results": [{"name": name(m), "data": points()} for _ in range(draw.randint(0, 4))]} for m in metrics]
        rows.append((key, dataset, "NET", "1h", dt.datetime(2031, 7, 9), data))
    return rows


@pytest.fixture(scope="module")
def rows():
    return drawn_responses(150)


@pytest.fixture(scope="module")
def responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def walked(rows):
    """Every point with its place, and whether its series has a good name."""
    for key, dataset, *_, data in rows:
        for m, element in enumerate(data):
            for r, result in enumerate(element["results"]):
                good = result["name"].startswith(element["metric"] + "_") and (dataset == "demand" or "|" in result["name"])
                for p, point in enumerate(result["data"]):
                    yield key, dataset, element["metric"], (m, r, p), result["name"], point["timestamp"], point["value"], good


def in_order(found):
    return sorted(map(tuple, found), key=repr)


def test_every_point_keeps_its_place(rows, responses):
    want = [(key, dataset, metric, m, name, r, p, time, value) for key, dataset, metric, (m, r, p), name, time, value, _ in walked(rows)]
    assert in_order(decode.flatten_series(responses).collect()) == in_order(want)


def test_power_rows_and_rejected_names(rows, responses):
    want = []
    for key, dataset, metric, _, name, time, value, good in walked(rows):
        if dataset == "power" and good:
            area, _, source = name.removeprefix(metric + "_").partition("|")
            want.append((key, time, area, source, value))
    assert in_order(decode.decode_power(responses).collect()) == in_order(want)
    good = {(key, *place[:2]) for key, *_, place, _, _, _, accepted in walked(rows) if accepted}
    rejected = {(r["response_id"], r["metric_pos"], r["result_pos"]): r["points"] for r in decode.series_name_rejects(responses).collect()}
    assert rejected and not good & rejected.keys()
    assert sum(rejected.values()) == sum(not accepted for *_, accepted in walked(rows))


def test_last_point_of_each_demand_metric_wins(rows, responses):
    want = {}
    for key, dataset, metric, place, name, time, value, good in sorted(walked(rows), key=lambda w: (w[0], w[3])):
        if dataset == "demand" and good:
            want.setdefault((key, time, name.removeprefix(metric + "_")), {})[metric] = value
    got = {tuple(r[:3]): tuple(r[3:]) for r in decode.pivot_demand(decode.decode_demand(responses)).collect()}
    assert got == {key: (both.get("demand"), both.get("demand_gross")) for key, both in want.items()}
