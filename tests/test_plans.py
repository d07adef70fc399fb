"""Plan properties: JVM-only transforms, map-side reduction, pruning, and stable results."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from gridlake.operators import clean, generation
from gridlake.operators.quality import Expectation
from gridlake.plans import catalog, places, series, silver
from tests.compare import normalise

TRANSFORMS = [
    (series, "daily_minimum_demand"), (series, "latest_power_rows"), (series, "power_demand_join"),
    (series, "generation_mix"), (series, "series_gaps"), (series, "pivot_demand"), (series, "reconcile_load"),
    (places, "polygon_area"), (places, "region_weather_hourly"), (places, "weather_correlation"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key", TRANSFORMS, ids=lambda k: k[1])
def test_no_python_in_transforms(spark, folder, key):
    module, name = key
    plan = _plan(getattr(module, name)(spark, folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_latest_reading_reduces_before_the_shuffle(spark, folder):
    plan = _plan(series.latest_power_rows(spark, folder))
    # The plan text lists the root first, so the map-side partial max appears after (below) the exchange.
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")


def test_silver_reads_prune_market_months(spark, folder):
    silver.silver_demand_build(spark, folder)
    month = spark.table(silver.SILVER_DEMAND).agg(F.min("market_month")).first()[0]
    df = spark.table(silver.SILVER_DEMAND).where(F.col("market_month") == F.lit(month))
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head().toString()
    assert "PartitionFilters: [isnotnull(market_month" in scan


@pytest.mark.parametrize("partitions", [3, 17])
def test_results_do_not_depend_on_partition_count(spark, folder, partitions):
    base = normalise(series.daily_minimum_demand(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        other = normalise(series.daily_minimum_demand(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_results_do_not_depend_on_session_zone(spark, folder):
    base = normalise(series.daily_minimum_demand(spark, folder).select(
        "network_region", "market_date", "market_hour", "demand_mw").collect())
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        other = normalise(series.daily_minimum_demand(spark, folder).select(
            "network_region", "market_date", "market_hour", "demand_mw").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_materialized_view_stores_checked_rows(spark):
    rule = Expectation("check_id_present", F.col("check_id").isNotNull(), "fail")
    out = catalog.materialized_view(
        spark, "bronze.pipeline_check", "Five generated ids, to check the table pipeline.",
        lambda s: s.range(5).withColumnRenamed("id", "check_id"), [rule],
    )
    assert sorted(r.check_id for r in out.collect()) == [0, 1, 2, 3, 4]
    assert spark.catalog.getTable("bronze.pipeline_check").description


@pytest.mark.parametrize("query", [
    lambda spark, folder: clean.latest_power(series.clean_power_rows(spark, folder)),
    series.latest_power_rows,
    series.series_inventory,
    series.monthly_energy,
])
def test_scanned_rows_are_dealt_evenly_before_they_are_sorted(spark, folder, query):
    assert "Sort" not in _plan(query(spark, folder)).split("Exchange")[-1]


@pytest.mark.parametrize("query", [
    series.latest_power_rows,
    series.series_inventory,
    series.monthly_energy,
])
def test_readings_are_dealt_by_number_and_not_by_compressed_size(spark, folder, query):
    exchanges = [line for line in _plan(query(spark, folder)).splitlines() if "Exchange" in line]
    assert all("REPARTITION_BY_NUM" in line for line in exchanges[-2:])


@pytest.mark.parametrize(("partitions", "least", "most"), [(8, 64, 200), (1000, 200, 200)])
def test_no_task_holds_many_power_rows_whatever_the_shuffle_partitions(spark, folder, partitions, least, most):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        dealt = re.findall(r", (\d+)\), REPARTITION_BY_NUM", _plan(series.monthly_energy(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(dealt) == 2 and all(least <= int(n) <= most for n in dealt)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_monthly_energy_does_not_depend_on_the_order_of_readings(spark, partitions):
    values = [(i * 7919 % 10007) / 1e4 * 10 ** (i % 5) for i in range(700)]
    rows = [("NSW1", "wind", v) for v in values] + [("NSW1", "hydro", None), ("NSW1", "coal", math.inf)]
    readings = spark.createDataFrame(rows, "network_region string, fueltech string, power_mw double")
    dated = readings.repartition(partitions).withColumn("market_date", F.to_date(F.lit("2015-02-03")))
    got = {r.fueltech: r.energy_mwh for r in generation.monthly_energy(dated).collect()}
    assert got == {"wind": math.fsum(values), "hydro": None, "coal": math.inf}
