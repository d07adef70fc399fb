"""File landing round trips, resumable backfill and exactly-once streaming.

All rows, responses and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlake.plans import landing
from gridlake.sources.tables import touched_partitions

U = dt.timezone.utc


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"gridlake-{prefix}-")


def _fake_fetch(spark):
    def fetch(chunks):
        recs = chunks.select(
            "chunk_id", F.date_format("chunk_start", "yyyy-MM-dd'T'HH:mm:ss").alias("interval"),
            F.lit("NSW1").alias("network_region"), F.lit("coal").alias("fueltech"), F.lit(1.0).alias("power"),
            F.lit(5.0).alias("demand"), F.lit(6.0).alias("demand_gross"),
        )
        return recs.select("chunk_id", *landing.POWER_COLUMNS), recs.select("chunk_id", *landing.DEMAND_COLUMNS)

    return fetch


def test_backfill_lands_pending_chunks_and_a_rerun_fetches_nothing(spark):
    root = fresh("backfill")
    req = spark.createDataFrame([(1, "NEM", dt.datetime(2015, 1, 1), dt.datetime(2015, 3, 15), 32)],
                                "request_id bigint, network_code string, range_start timestamp_ntz, range_end timestamp_ntz, max_days int")
    listing = spark.createDataFrame([("/data/landing/backfill/nem/power_20150101_20150202.csv",),
                                     ("/data/landing/backfill/nem/demand_20150101_20150202.csv",)], "path string")
    summary, new = landing.run_backfill(spark, req, listing, _fake_fetch(spark), root)
    s = summary.first()
    assert (s.total_chunks, s.skipped, s.fetched, s.total_rows) == (3, 1, 2, 4)
    assert os.path.exists(f"{root}/data/landing/backfill/nem/power_20150202_20150306.csv")
    summary2, _ = landing.run_backfill(spark, req, listing.unionByName(new), _fake_fetch(spark), root)
    s2 = summary2.first()
    assert (s2.skipped, s2.fetched, s2.total_rows) == (3, 0, 0)


def test_snapshot_never_overwrites(spark):
    folder = fresh("snap")
    run = dt.datetime(2026, 3, 15, 14, 30)
    out = {r.dataset: r for r in landing.land_snapshot(spark, _fake_fetch(spark), run, folder).collect()}
    assert out["power"].file_name == "power_20260315_143000.csv" and out["power"].rows == 1
    assert out["power"].window_end == dt.datetime(2026, 3, 15, 14) and out["demand"].rows == 1
    with pytest.raises(FileExistsError):
        landing.land_snapshot(spark, _fake_fetch(spark), run, folder)


def test_backfill_restart_fetches_only_chunks_that_lack_a_file(spark):
    root = fresh("backfill-restart")
    req = spark.createDataFrame([(1, "NEM", dt.datetime(2015, 1, 1), dt.datetime(2015, 3, 15), 32)],
                                "request_id bigint, network_code string, range_start timestamp_ntz, range_end timestamp_ntz, max_days int")
    empty = spark.createDataFrame([], "path string")
    s1, _ = landing.run_backfill(spark, req, empty, _fake_fetch(spark), root)
    assert s1.first().fetched == 3
    s2, _ = landing.run_backfill(spark, req, empty, _fake_fetch(spark), root)
    assert (s2.first().skipped, s2.first().fetched) == (3, 0)
    # As if the run had stopped before the demand file of the second chunk.
    os.remove(f"{root}/data/landing/backfill/nem/demand_20150202_20150306.csv")
    s3, new = landing.run_backfill(spark, req, empty, _fake_fetch(spark), root)
    assert (s3.first().skipped, s3.first().fetched, s3.first().total_rows) == (2, 1, 2)
    assert {r.path.rsplit("/", 1)[-1] for r in new.collect()} == {"power_20150202_20150306.csv", "demand_20150202_20150306.csv"}


def _scanned_partitions(df):
    """What the scans of a plan filter their partitions by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "PartitionFilters: [" in line and "PartitionFilters: []" not in line]


def test_only_partitions_that_a_batch_touches_are_read(spark):
    path = f"{fresh('touched')}/t"
    rows = spark.range(40).select("id", F.expr("date_add(date'2015-01-01', cast(id % 4 as int))").alias("day"))
    rows.write.partitionBy("day").parquet(path)
    touched = touched_partitions(spark.read.parquet(path), rows.where("id in (1, 5, 2)"), "day")
    assert _scanned_partitions(touched)
    assert {r.id % 4 for r in touched.collect()} == {1, 2} and touched.count() == 20
    nothing = touched_partitions(spark.read.parquet(path), rows.where("id < 0"), "day")
    assert nothing.count() == 0


def test_csv_sink_files_hold_each_responses_records(spark, folder):
    from gridlake.operators import decode
    from gridlake.plans import sinks
    from gridlake.sources.tables import read_table

    got = {r.file_name: r for r in sinks.csv_sink(spark, folder).collect()}
    responses = read_table(spark, folder, "api_responses")
    counts = {r.response_id: r["count"] for r in decode.decode_power(responses).groupBy("response_id").count().collect()}
    power_ids = [r.response_id for r in responses.where("dataset = 'power'").select("response_id").collect()]
    assert set(got) == {f"power_{i}.csv" for i in power_ids}
    for i in power_ids:
        r = got[f"power_{i}.csv"]
        n = counts.get(i, 0)
        assert r.data_lines == n
        assert r.header == ("interval,network_region,fueltech,power" if n else None)


def _arrivals(spark, df, order_col, parts):
    """Write a table as ``parts`` files in arrival order, yielding the folder after each arrival."""
    src = fresh("arrivals")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(parts, 0, -1):  # latest-landed rows arrive first: any order must give the same result
        ranked.where(F.col("_part") == p).drop("_part").write.parquet(f"{src}/part{p}")
        yield src
