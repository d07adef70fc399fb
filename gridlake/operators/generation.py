"""Generation analytics on latest (deduplicated) power rows.

Power is long (one row per interval, region and fueltech). Joins with demand
first aggregate power to demand's grain, (interval_start, region), so the join
is one-to-one on a key both sides are already hash-partitioned by.
Each hourly row stands for one hour, so MW sums are MWh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import month_start

ROOFTOP = "solar_rooftop"


def _nonneg(c):
    """max(c, 0) that stays null for null readings (``greatest`` would skip the null)."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def _steady_sum(c):
    """Sum of readings that is the same however Spark deals and orders them.

    Multiples of 2^-20 add up without rounding as long as the sum stays below 2^33. What readings have beyond them is
    added by itself, and is too small for its rounding to show.
    """
    usual = F.abs(c) < 2.0**33
    coarse = F.when(usual, F.rint(c * 2.0**20) / 2.0**20).otherwise(c)
    return F.sum(coarse) + F.coalesce(F.sum(F.when(usual, c - coarse)), F.lit(0.0))


def _power_by_interval(latest_p: DataFrame) -> DataFrame:
    return latest_p.groupBy("interval_start", "network_region").agg(
        F.sum(F.when(F.col("fueltech") == ROOFTOP, F.col("power_mw"))).alias("rooftop_mw"),
        F.sum("power_mw").alias("generation_mw"),
        F.sum(F.when(F.col("fueltech") != ROOFTOP, F.col("power_mw"))).alias("scheduled_mw"),
    )


def power_demand_join(latest_d: DataFrame, latest_p: DataFrame) -> DataFrame:
    """Rooftop and total generation beside every latest demand row."""
    p = _power_by_interval(latest_p)
    j = latest_d.join(p, ["interval_start", "network_region"], "left")
    return j.select(
        "interval_start", "network_region", "market_date", "market_hour", "demand_mw",
        "demand_gross_mw", "rooftop_mw", "generation_mw",
    )


def net_import_estimate(latest_d: DataFrame, latest_p: DataFrame) -> DataFrame:
    """Hourly demand minus the region's own scheduled (non-rooftop) generation."""
    p = _power_by_interval(latest_p)
    j = latest_d.join(p, ["interval_start", "network_region"], "left")
    return j.select(
        "interval_start", "network_region", "demand_mw", "scheduled_mw",
        (F.col("demand_mw") - F.col("scheduled_mw")).alias("net_import_mw"),
    )


def fueltech_rollup(latest_p: DataFrame) -> DataFrame:
    """Fuel technologies summed into groups (text before the first ``_``) per interval and region."""
    g = latest_p.withColumn("fueltech_group", F.substring_index("fueltech", "_", 1))
    return g.groupBy("interval_start", "network_region", "fueltech_group").agg(
        F.min("market_date").alias("market_date"),
        F.min("market_hour").alias("market_hour"),
        F.sum("power_mw").alias("power_mw"),
        F.count(F.lit(1)).alias("members"),
    )


def generation_mix(latest_p: DataFrame) -> DataFrame:
    """Each fueltech's share of a region's monthly generation energy; negatives count as 0."""
    m = latest_p.withColumn("month", month_start("market_date"))
    e = m.groupBy("network_region", "month", "fueltech").agg(
        F.sum(_nonneg(F.col("power_mw"))).alias("energy_mwh")
    )
    total = F.sum("energy_mwh").over(Window.partitionBy("network_region", "month"))
    return e.withColumn("share", F.when(total != 0, F.col("energy_mwh") / total))


def rooftop_share_daily(latest_p: DataFrame) -> DataFrame:
    """Rooftop solar's share of each region's daily generation energy."""
    d = latest_p.groupBy("network_region", "market_date").agg(
        F.sum(F.when(F.col("fueltech") == ROOFTOP, F.col("power_mw"))).alias("rooftop_mwh"),
        F.sum(_nonneg(F.col("power_mw"))).alias("generation_mwh"),
    )
    return d.withColumn(
        "rooftop_share", F.when(F.col("generation_mwh") != 0, F.col("rooftop_mwh") / F.col("generation_mwh"))
    )


def monthly_energy(latest_p: DataFrame) -> DataFrame:
    """Signed monthly energy (MWh) and hours with a reading, per region and fueltech."""
    m = latest_p.withColumn("month", month_start("market_date"))
    return m.groupBy("network_region", "fueltech", "month").agg(
        _steady_sum(F.col("power_mw")).alias("energy_mwh"), F.count("power_mw").alias("hours")
    )


def rooftop_peak_hour(latest_p: DataFrame) -> DataFrame:
    """Market hour with the highest mean rooftop output per region and month (earliest on ties)."""
    r = latest_p.where((F.col("fueltech") == ROOFTOP) & F.col("power_mw").isNotNull())
    r = r.withColumn("month", month_start("market_date"))
    hourly = r.groupBy("network_region", "month", "market_hour").agg(F.avg("power_mw").alias("mean_mw"))
    peak = hourly.groupBy("network_region", "month").agg(
        F.max(F.struct(F.col("mean_mw"), (-F.col("market_hour")).alias("neg_hour"))).alias("_p")
    )
    days = r.groupBy("network_region", "month").agg(F.count_distinct("market_date").alias("days"))
    return peak.join(days, ["network_region", "month"]).select(
        "network_region", "month", (-F.col("_p.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_p.mean_mw").alias("peak_mean_mw"), "days",
    )


def series_inventory(latest_p: DataFrame) -> DataFrame:
    """Span, size and range of each (region, fueltech) power series."""
    return latest_p.groupBy("network_region", "fueltech").agg(
        F.min("interval_start").alias("first_interval"),
        F.max("interval_start").alias("last_interval"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("power_mw").isNull()).alias("null_hours"),
        F.min("power_mw").alias("min_power_mw"),
        F.max("power_mw").alias("max_power_mw"),
    )


def series_gaps(latest_p: DataFrame) -> DataFrame:
    """Maximal runs of missing whole hours inside each (region, fueltech) series.

    A window per series orders at most one row per hour (rows are already
    deduplicated), so a task holds one series' hours, bounded by the calendar.
    """
    hour_us = 3_600_000_000
    on_hour = latest_p.select("network_region", "fueltech", F.unix_micros("interval_start").alias("us")).where(
        F.pmod(F.col("us"), F.lit(hour_us)) == 0
    )
    w = Window.partitionBy("network_region", "fueltech").orderBy("us")
    nxt = on_hour.withColumn("next_us", F.lead("us").over(w))
    gaps = nxt.where(F.col("next_us") - F.col("us") > hour_us)
    return gaps.select(
        "network_region", "fueltech",
        F.timestamp_micros(F.col("us") + hour_us).alias("gap_start"),
        F.timestamp_micros(F.col("next_us") - hour_us).alias("gap_end"),
        ((F.col("next_us") - F.col("us")) / hour_us - 1).cast("bigint").alias("missing_hours"),
    )
