"""Cleaning, latest-reading choice, expectations and the run-log row.

Rows are made up for the tests and include dirty keys, repeats and nulls.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.operators import clean, quality
from gridlake.plans import catalog

U = dt.timezone.utc
POWER = "interval string, network_region string, fueltech string, power double, source_file string, line_no bigint, landed_at timestamp"


def power(spark, rows):
    return spark.createDataFrame(rows, POWER)


def t(d):
    return dt.datetime(2015, 2, d, tzinfo=U)


def test_latest_prefers_landed_then_file_then_line_and_keeps_null(spark):
    rows = [
        ("2015-01-01T00:00:00+10:00", "NSW1", "coal", 1.0, "f1", 2, t(1)),
        ("2014-12-31T14:00:00+00:00", " nsw1 ", "COAL ", None, "f2", 9, t(3)),  # same key, later, null value
        ("2015-01-01T00:00:00", "NSW1", "coal", 3.0, "f0", 5, t(3)),            # same landing time, smaller file
        ("2015-01-01T00:00:00+10:00", "NSW1", "coal", 4.0, "f2", 3, t(3)),       # same file, smaller line
    ]
    got = clean.latest_power(clean.clean_power(power(spark, rows))).collect()
    assert len(got) == 1
    assert (got[0].source_file, got[0].line_no, got[0].power_mw) == ("f2", 9, None)


def test_bad_rows_are_set_aside_with_first_reason(spark):
    rows = [
        ("n/a", "NSW1", "coal", 1.0, "f", 2, t(1)),
        (None, None, "coal", 1.0, "f", 3, t(1)),
        ("2015-01-01T00:00:00+10:00", "  ", "coal", 1.0, "f", 4, t(1)),
        ("2015-01-01T00:00:00+10:00", "NSW1", None, 1.0, "f", 5, t(1)),
        ("2015-01-01T00:00:00+10:00", "NSW1", "coal", None, "f", 6, t(1)),
    ]
    df = power(spark, rows)
    q = {r.line_no: r.reason for r in clean.power_quarantine(df).collect()}
    assert q == {2: "bad_interval", 3: "bad_interval", 4: "bad_key", 5: "bad_key"}
    assert [r.line_no for r in clean.clean_power(df).collect()] == [6]


def test_expectation_true_false_null_counts_two_violations(spark):
    df = spark.createDataFrame([(1.0, 0.5), (1.0, 2.0), (None, 1.0)], "demand double, demand_gross double")
    rule = quality.Expectation("gross_not_below_demand", F.col("demand_gross") >= F.col("demand"))
    r = quality.expectation_counts(df, [rule], "t").first()
    assert (r.rows, r.violations, r.action) == (3, 2, "warn")


def test_expectation_actions(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    drop = quality.Expectation("x_present", F.col("x").isNotNull(), "drop")
    assert quality.enforce(df, [drop]).count() == 2
    fail = quality.Expectation("x_present", F.col("x").isNotNull(), "fail")
    with pytest.raises(quality.ExpectationFailed):
        quality.enforce(df, [fail])
    with pytest.raises(ValueError):
        quality.Expectation("x", F.lit(True), "maybe")


def test_run_log_row_fields_and_status(spark):
    start = dt.datetime(2026, 9, 5, 10, 0, tzinfo=U)
    end = dt.datetime(2026, 9, 5, 10, 5, tzinfo=U)
    row = catalog.run_log_row(spark, "job", start, end, 1000, 980, "success").first()
    assert (row.rows_in, row.rows_out, row.status) == (1000, 980, "success")
    assert catalog.run_log_row(spark, "job", start, end, 0, 0, "failed").first().status == "failed"
    with pytest.raises(ValueError):
        catalog.run_log_row(spark, "job", start, end, 0, 0, "maybe")


def test_one_pass_latest_equals_clean_then_latest(spark, folder):
    from gridlake.sources.tables import read_table
    from tests.compare import normalise

    p = read_table(spark, folder, "fueltech_power")
    d = read_table(spark, folder, "region_demand")
    assert normalise(clean.latest_power_from_bronze(p).collect()) == normalise(clean.latest_power(clean.clean_power(p)).collect())
    assert normalise(clean.latest_demand_from_bronze(d).collect()) == normalise(clean.latest_demand(clean.clean_demand(d)).collect())


def test_silver_build_fail_action_stops_and_logs_failure(spark):
    from gridlake.plans import silver

    rows = [("2015-01-01T00:00:00+10:00", "NSW1", "coal", None, "f", 2, t(1))]
    before = spark.table("gold.run_log").count() if spark.catalog.tableExists("gold.run_log") else 0
    with pytest.raises(quality.ExpectationFailed):
        silver.build_silver_power(spark, power(spark, rows), action="fail")
    log = spark.table("gold.run_log").orderBy(F.desc("end_time")).first()
    assert spark.table("gold.run_log").count() == before + 1 and log.status == "failed"
