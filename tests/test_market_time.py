"""Interval parsing and market-time parts, including dirty text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.functions.market_time import market_date, market_hour, market_time, parse_interval

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Sydney"])
def test_three_spellings_name_one_instant_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2015-01-01T00:00:00+10:00",), ("2014-12-31T14:00:00+00:00",), ("2015-01-01T00:00:00",),
             ("2014-12-31T14:00:00Z",), (" 2015-01-01T00:00:00+10:00 ",)], "s string")
        out = df.select(
            F.unix_micros(parse_interval("s")).alias("us"), market_time(parse_interval("s")).alias("mt"),
            market_date(parse_interval("s")).alias("d"), market_hour(parse_interval("s")).alias("h"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2014, 12, 31, 14, tzinfo=UTC).timestamp() * 1_000_000)
    assert {r["us"] for r in out} == {expected}
    assert {r["mt"] for r in out} == {dt.datetime(2015, 1, 1, 0, 0)}
    assert {r["d"] for r in out} == {dt.date(2015, 1, 1)}
    assert {r["h"] for r in out} == {0}


@pytest.mark.parametrize("text", [None, "", "n/a", "2015-02-30T00:00:00+10:00", "2015-01-01T24:00:00",
                                  "2015-01-01 00:00:00", "2015-01-01T00:00:00+1000", "2015-1-01T00:00:00",
                                  "2015-01-01T00:00:00+10:00\n", "2015-01-01T00:00:00+18:01", "2015-01-01T00:00:60Z"])
def test_bad_interval_text_gives_null(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_interval("s").alias("i")).first()["i"] is None


def test_other_offsets_convert_to_market_time(spark):
    df = spark.createDataFrame([("2015-01-01T05:00:00-03:30",)], "s string")
    r = df.select(market_time(parse_interval("s")).alias("mt")).first()
    assert r["mt"] == dt.datetime(2015, 1, 1, 18, 30)
