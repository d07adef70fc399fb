"""Scheduled refresh: bring silver and the gold daily table up to date with newly landed rows.

A refresh reads only what the new rows touch. It merges them into the months of the silver tables that they fall in,
and recomputes the region-days of the gold table that have a new or restated reading. Every step can be repeated: if a
refresh stops half-way, running it again on the same rows completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import clean, demand
from gridlake.plans import catalog, silver
from gridlake.sources.tables import cut_lineage, read_table, touched_partitions
from gridlake.streaming.jobs import append_unseen, upsert_latest

GOLD_DAILY = "gold.region_daily"
MONTH = "market_month"
DAY = ["network_region", "market_date"]
MEASURES = ["demand_hours", "min_demand_mw", "max_demand_mw", "mean_demand_mw", "max_suppression_mw", "rooftop_mwh"]
#: Measures that differ by no more are equal: sums depend on the order of their terms.
TOLERANCE = 1e-6

_POWER_KEY = ["interval_start", "network_region", "fueltech"]
_DEMAND_KEY = ["interval_start", "network_region"]


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.trunc("market_date", "month"))


def _reread(spark: SparkSession, table: str) -> None:
    """Let the catalog see files and partitions that were written to a table's folder."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def build_tables(spark: SparkSession, power: DataFrame, demand_rows: DataFrame) -> None:
    """Build both silver tables, their quarantines and the gold daily table anew from bronze rows."""
    latest_power, latest_demand = clean.latest_power(clean.clean_power(power)), clean.latest_demand(clean.clean_demand(demand_rows))
    stored_power = catalog.publish(_by_month(latest_power), silver.SILVER_POWER, silver.POWER_COMMENTS, partition_by=[MONTH])
    stored_demand = catalog.publish(_by_month(latest_demand), silver.SILVER_DEMAND, silver.DEMAND_COMMENTS, partition_by=[MONTH])
    note = {None: "Rows set aside by cleaning, with the reason."}
    catalog.publish(clean.power_quarantine(power), silver.POWER_QUARANTINE, note)
    catalog.publish(clean.demand_quarantine(demand_rows), silver.DEMAND_QUARANTINE, note)
    daily = demand.gold_region_daily(stored_demand, stored_power)
    catalog.publish(_by_month(daily), GOLD_DAILY, silver.GOLD_DAILY_COMMENTS, partition_by=[MONTH])


def _differs(name: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    return (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > TOLERANCE, F.lit(False))


def _refresh_days(spark: SparkSession, days: DataFrame) -> DataFrame:
    """Recompute the region-days of ``days`` in the gold table; returns those that are ``added`` or ``changed``."""
    power, hourly, gold = (touched_partitions(spark.table(t), days, MONTH) for t in (silver.SILVER_POWER, silver.SILVER_DEMAND, GOLD_DAILY))
    keys = days.select(*DAY)
    now = demand.gold_region_daily(hourly.join(keys, DAY, "left_semi"), power.join(keys, DAY, "left_semi"))
    both = now.alias("new").join(gold.withColumn("known", F.lit(True)).alias("old"), DAY, "left")
    differs = F.lit(False)
    for name in MEASURES:
        differs = differs | _differs(name)
    change = F.when(F.col("old.known").isNull(), "added").when(differs, "changed")
    changes = cut_lineage(both.select(*DAY, *(F.col(f"new.{name}") for name in MEASURES), change.alias("change")).where("change is not null"))
    months = _by_month(changes)
    if not changes.isEmpty():
        # Whole months are replaced, so their other days are written back as they are.
        others = touched_partitions(spark.table(GOLD_DAILY), months, MONTH).join(changes.select(*DAY), DAY, "left_anti")
        staged = cut_lineage(others.unionByName(months.drop("change")))
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(catalog.table_location(spark, GOLD_DAILY))
        _reread(spark, GOLD_DAILY)
    return changes.select(*DAY, "change")


def refresh(spark: SparkSession, power: DataFrame, demand_rows: DataFrame) -> DataFrame:
    """Apply newly landed bronze rows to the silver and gold tables; returns the region-days that changed.

    A key's reading is replaced where the new rows hold one that landed later. Rows with bad keys go to quarantine,
    once each, and the run is logged.
    """
    start, rows_in = catalog.utc_now(), 0
    try:
        rows_in = power.count() + demand_rows.count()
        days = []
        for bronze, cleaned, rejected, table, quarantine, key in (
            (power, clean.clean_power(power), clean.power_quarantine(power), silver.SILVER_POWER, silver.POWER_QUARANTINE, _POWER_KEY),
            (demand_rows, clean.clean_demand(demand_rows), clean.demand_quarantine(demand_rows), silver.SILVER_DEMAND, silver.DEMAND_QUARANTINE, _DEMAND_KEY),
        ):
            if bronze.isEmpty():
                continue
            append_unseen(spark, rejected, catalog.table_location(spark, quarantine), ["source_file", "line_no"])
            spark.catalog.refreshTable(quarantine)
            new = _by_month(cleaned)
            upsert_latest(spark, new, catalog.table_location(spark, table), key, clean.LANDING_ORDER, MONTH)
            _reread(spark, table)
            counted = new.where("fueltech = 'solar_rooftop'") if "fueltech" in key else new
            days.append(counted.select(*DAY, MONTH))
        if days:
            changes = _refresh_days(spark, cut_lineage(days[0].unionByName(days[-1]).distinct()))
        else:
            changes = spark.createDataFrame([], "network_region string, market_date date, change string")
        rows_out = changes.count()
    except Exception:
        catalog.append_run_log(spark, catalog.run_log_row(spark, "daily_refresh", start, catalog.utc_now(), rows_in, 0, "failed"))
        raise
    catalog.append_run_log(spark, catalog.run_log_row(spark, "daily_refresh", start, catalog.utc_now(), rows_in, rows_out, "success"))
    return changes


def daily_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Build the tables from rows landed before ``cutoff``, refresh them with the rest, and return the gold table.

    ``cutoff`` defaults to the middle of the power rows' landing times. ``change`` says what the refresh did to each
    region-day: ``added``, ``changed`` or ``unchanged``.
    """
    power, demand_rows = read_table(spark, folder, "fueltech_power"), read_table(spark, folder, "region_demand")
    if cutoff is None:
        least, greatest = power.agg(F.unix_micros(F.min("landed_at")), F.unix_micros(F.max("landed_at"))).first()
        instant = F.timestamp_micros(F.lit((least + greatest) // 2))
    else:
        instant = F.lit(cutoff).cast("timestamp")
    early = F.col("landed_at") < instant
    build_tables(spark, power.where(early), demand_rows.where(early))
    changes = refresh(spark, power.where(~early), demand_rows.where(~early))
    daily = spark.table(GOLD_DAILY).join(changes, DAY, "left")
    return daily.select(*DAY, *MEASURES, F.coalesce("change", F.lit("unchanged")).alias("change"))
