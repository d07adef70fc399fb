"""Backfill chunk plans, landing names, pending chunks and trailing windows."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlake.operators import planning

REQ_SCHEMA = "request_id bigint, network_code string, range_start timestamp_ntz, range_end timestamp_ntz, max_days int"


def chunks_of(spark, start, end, max_days=32):
    req = spark.createDataFrame([(1, "NEM", start, end, max_days)], REQ_SCHEMA)
    return sorted(planning.chunk_ranges(req).collect(), key=lambda r: r.chunk_index)


D = dt.datetime


@pytest.mark.parametrize("start,end,n", [
    (D(2015, 1, 1), D(2015, 6, 1), 5), (D(2015, 1, 1), D(2015, 12, 31), 12), (D(2015, 1, 1), D(2015, 1, 15), 1),
    (D(2015, 1, 1), D(2015, 1, 1), 0), (D(2015, 2, 1), D(2015, 1, 1), 0), (D(2015, 1, 1), D(2015, 2, 2), 1),
])
def test_chunks_tile_the_range(spark, start, end, n):
    cs = chunks_of(spark, start, end)
    assert len(cs) == n
    if n:
        assert cs[0].chunk_start == start and cs[-1].chunk_end == end
        for a, b in zip(cs, cs[1:]):
            assert a.chunk_end == b.chunk_start
        assert all((c.chunk_end - c.chunk_start) <= dt.timedelta(days=32) for c in cs)


def test_names_carry_both_dates(spark):
    (c,) = chunks_of(spark, D(2015, 1, 1), D(2015, 2, 2))
    assert c.power_file == "power_20150101_20150202.csv" and c.demand_file == "demand_20150101_20150202.csv"


def test_invalid_requests_are_rejected_not_planned(spark):
    req = spark.createDataFrame(
        [(1, "NEM", D(2015, 1, 1), D(2015, 2, 1), 0), (2, "NEM", D(2015, 1, 1), None, 32),
         (3, "NEM", D(2015, 1, 1), D(2015, 2, 1), None), (4, "NEM", D(2015, 1, 1), D(2015, 2, 1), -3)], REQ_SCHEMA)
    assert planning.chunk_ranges(req).count() == 0
    assert sorted(r.request_id for r in planning.rejected_requests(req).collect()) == [1, 2, 3, 4]


def test_pending_needs_both_files_listed_any_size(spark):
    req = spark.createDataFrame([(1, "NEM", D(2015, 1, 1), D(2015, 3, 15), 32)], REQ_SCHEMA)
    chunks = planning.chunk_ranges(req)
    listing = spark.createDataFrame([
        ("/data/landing/backfill/nem/power_20150101_20150202.csv",),
        ("/data/landing/backfill/nem/demand_20150101_20150202.csv",),
        ("/data/landing/backfill/nem/power_20150202_20150306.csv",),
    ], "path string")
    pend = sorted(planning.pending_chunks(chunks, listing).collect(), key=lambda r: r.chunk_index)
    assert [(p.chunk_index, p.power_listed, p.demand_listed) for p in pend] == [(2, True, False), (3, False, False)]


@pytest.mark.parametrize("now", [D(2026, 3, 15, 0, 30), D(2026, 3, 15, 0, 47, 23)])
def test_trailing_window_whole_market_hours(spark, now):
    df = spark.createDataFrame([(now.replace(tzinfo=dt.timezone.utc),)], "requested_at timestamp")
    r = planning.trailing_window(df).first()
    assert r.window_end == D(2026, 3, 15, 10, 0)
    assert r.window_end - r.window_start == dt.timedelta(days=7)
