"""Loading raw API answers, compared with a plain reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from gridlake.operators import payloads
from gridlake.plans import source

SCHEMA = (
    "payload_id long, dataset string, network_code string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "status_code int, received_at timestamp, body string"
)
DAY = dt.datetime(2024, 5, 1)


def parsed(row):
    """The body as an object, and whether it is usable."""
    try:
        body = json.loads(row["body"] or "")
    except ValueError:
        return None, False
    if not isinstance(body, dict):
        return None, False
    return body, row["status_code"] == 200 and isinstance(body.get("data"), list) and body.get("error") is None


def instant(text):
    text = (text or "").strip(" ")
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text if re.search(r"(Z|[+-]\d\d:\d\d)$", text) else text + "+10:00").astimezone(dt.timezone.utc)
    except ValueError:
        return None


def plain_readings(rows):
    latest = {}
    for row in rows:
        window = (row["network_code"], row["window_start"], row["window_end"])
        if parsed(row)[1]:
            order = (row["received_at"], row["payload_id"])
            latest[window, row["dataset"]] = max(latest.get((window, row["dataset"]), (order, row)), (order, row), key=lambda x: x[0])
    found = {}
    for (window, dataset), (order, row) in latest.items():
        if not all((window, name) in latest for name in ("power", "demand")):
            continue
        for m, element in enumerate(parsed(row)[0]["data"]):
            metric = element["metric"]
            if metric not in (("power",) if dataset == "power" else ("demand", "demand_gross")):
                continue
            for r, result in enumerate(element["results"]):
                name = result["name"]
                if not name.startswith(metric + "_") or (dataset == "power" and "|" not in name):
                    continue
                region, _, fueltech = name[len(metric) + 1 :].partition("|") if dataset == "power" else (name[len(metric) + 1 :], "", None)
                for p, (when, value) in enumerate(result["data"]):
                    key = (metric, instant(when), region.strip().upper(), fueltech and fueltech.strip().lower())
                    if key[1] and key[2] and key[3] != "":
                        found[key] = max(found.get(key, ((),)), ((*order, m, r, p), value, row["payload_id"]), key=lambda x: x[0])
    return {key: (None if value is None else float(value), payload_id) for key, (_, value, payload_id) in found.items()}


def test_stored_answers_match_a_plain_reading(spark, folder):
    rows = spark.read.parquet(f"{folder}/api_wire_payloads.parquet").collect()
    got = {tuple(r[k] for k in payloads.READING_KEY): (r["value"], r["payload_id"]) for r in source.source_load(spark, folder).collect()}
    want = {(m, t.replace(tzinfo=None), region, fuel): v for (m, t, region, fuel), v in plain_readings([r.asDict() for r in rows]).items()}
    assert want and {(k[0], _utc(k[1]), *k[2:]): v for k, v in got.items()} == want
    status = {(r["network_code"], r["window_start"], r["window_end"]): r for r in source.source_fetch_status(spark, folder).collect()}
    for window, row in status.items():
        mine = [r for r in rows if (r["network_code"], r["window_start"], r["window_end"]) == window]
        failures = sorted(((r["received_at"], r["payload_id"], parsed(r)[0] or {}) for r in mine if not parsed(r)[1]), key=lambda x: x[:2])
        last = failures[-1][2] if failures else {}
        expected = last.get("error") if last.get("error") is not None else last.get("detail")
        done = [any(parsed(r)[1] for r in mine if r["dataset"] == name) for name in ("power", "demand")]
        assert (row["requests"], row["power_done"], row["demand_done"], row["last_error"]) == (len(mine), *done, expected)
        assert row["rate_limited"] == sum(r["status_code"] == 429 for r in mine)


def _utc(value):
    """Collected timestamps are local times without a zone."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def answer(payload_id, dataset, day, value=1.0, **changes):
    """A made-up answer for one day, whose only reading is ``value``."""
    name = "power_NSW1|wind" if dataset == "power" else "demand_NSW1"
    body = {"data": [{"metric": dataset, "results": [{"name": name, "data": [[f"2024-05-{day:02}T00:00:00", value]]}]}]}
    start = DAY + dt.timedelta(days=day)
    row = {"payload_id": payload_id, "dataset": dataset, "network_code": "NEM", "window_start": start, "window_end": start + dt.timedelta(days=1),
           "status_code": 200, "received_at": DAY + dt.timedelta(minutes=payload_id), "body": json.dumps(body)} | changes
    return tuple(row.values())


def test_windows_load_once_and_only_when_complete(spark, tmp_path):
    target = str(tmp_path / "loaded")
    first = [answer(1, "power", 1), answer(2, "power", 2), answer(3, "demand", 2, None), answer(4, "demand", 1, body='{"data": [')]
    assert source.load_answers(spark, spark.createDataFrame(first, SCHEMA), target) == 1
    assert {(r["metric"], r["value"]) for r in source.loaded_readings(spark, target).collect()} == {("power", 1.0), ("demand", None)}
    assert [r["reason"] for r in spark.read.parquet(f"{target}/quarantine").collect()] == ["incomplete_body"]
    # Only the window that was open is loaded, though the other one has a new answer.
    more = spark.createDataFrame([*first, answer(5, "demand", 1, 7.0), answer(6, "power", 2, 9.0)], SCHEMA)
    assert [source.load_answers(spark, more, target) for _ in range(2)] == [1, 0]
    assert sorted(r["value"] or 0 for r in source.loaded_readings(spark, target).collect()) == [0, 1.0, 1.0, 7.0]


@pytest.mark.parametrize(
    ("body", "status", "reason", "message"),
    [
        (None, None, "no_answer", None), ("<html>", 502, "incomplete_body", None), ("[1]", 200, "incomplete_body", None),
        (' {"data": [], "error": null} ', 200, None, None), ('{"data": {}}', 200, "no_data_array", None), ('{"data": []}', None, "bad_status", None),
        ('{"data": [], "error": "late"}', 200, "error_in_body", "late"), ('{"detail": "a \\"b\\"", "error": null}', 422, "bad_status", 'a "b"'),
        ('{"error": "cut", "data": [', 200, "incomplete_body", None), ("", 200, "incomplete_body", None),
    ],
)
def test_reasons_and_messages(spark, body, status, reason, message):
    """Made-up bodies."""
    row = payloads.classify_answers(spark.createDataFrame([answer(1, "power", 1, body=body, status_code=status)], SCHEMA)).first()
    assert (row["reason"], row["message"]) == (reason, message)
