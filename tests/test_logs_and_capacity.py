"""Log appends of overlapping jobs, postcode padding, and capacity outside every region."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from gridlake.operators import capacity
from gridlake.plans import catalog


def test_overlapping_jobs_all_leave_their_log_row(spark):
    catalog.ensure_tables(spark)

    def append(k):
        now = catalog.utc_now()
        catalog.append_run_log(spark, catalog.run_log_row(spark, f"overlap-{k}", now, now, k, k, "success"))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(16)))
    assert spark.table(catalog.RUN_LOG).where("notebook_name like 'overlap-%'").count() == 16


def test_only_short_postcodes_are_padded(spark):
    rows = spark.createDataFrame([(" 800",), ("2000.0",), ("20001",)], "p string")
    assert [r[0] for r in rows.select(capacity.normalise_postcode(F.col("p"))).collect()] == ["0800", "2000", "20001"]


def test_regions_have_every_month_of_the_record(spark):
    """Made-up installations: the last month has only a battery."""
    rows = [("1", "solar", "2024-01-01", 5.0), ("1", "solar", "2024-03-01", 1.0), ("1", "battery", "2024-05-01", 9.0)]
    installed = spark.createDataFrame(rows, "postcode string, technology string, month string, capacity_kw double").withColumn("install_month", F.to_date("month"))
    weights = spark.createDataFrame([("1", 0, 0, 1.0)], "postcode string, cell_q long, cell_r long, weight double")
    regions = spark.createDataFrame([(0, 0, "R1")], "cell_q long, cell_r long, network_region string")
    monthly = capacity.region_capacity_monthly(installed, weights, regions).orderBy("month").collect()
    assert [(r["month"].month, r["capacity_kw"]) for r in monthly] == [(1, 5.0), (2, 5.0), (3, 6.0), (4, 6.0), (5, 6.0)]
