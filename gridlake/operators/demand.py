"""Demand analytics on latest (deduplicated) demand rows.

Everything here groups by (region, market_date) or (region, month) first, so
the fact data is reduced by a partial aggregate before any shuffle. Windows
only ever run over those small per-region daily tables (one row per region
and day), never over hourly fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import month_start

DAYTIME_HOURS = (10, 15)
EVENING_HOURS = (16, 21)


def suppression(gross: Column, demand: Column) -> Column:
    """Rooftop suppression of demand: gross minus operational, unclamped."""
    return gross - demand


def share(part: Column, whole: Column) -> Column:
    """part / whole, null when either is null or whole is 0."""
    return F.when(whole != 0, part / whole)


def solar_suppression(latest: DataFrame) -> DataFrame:
    """Hourly suppression and its share of gross demand, per latest demand row."""
    supp = suppression(F.col("demand_gross_mw"), F.col("demand_mw"))
    return latest.select(
        "interval_start", "network_region", "market_date", "market_hour", "demand_mw",
        "demand_gross_mw", supp.alias("suppression_mw"),
    ).withColumn("suppression_share", share(F.col("suppression_mw"), F.col("demand_gross_mw")))


def daily_minimum_demand(latest: DataFrame, hours: tuple[int, int] = DAYTIME_HOURS) -> DataFrame:
    """Lowest daytime demand per region and market day, with the suppression in that hour.

    The minimum is a grouped ``min`` over ``(demand_mw, market_hour, ...)``, so
    ties go to the earliest hour and the reduction is partial before the shuffle.
    """
    lo, hi = hours
    day = latest.where(F.col("market_hour").between(lo, hi) & F.col("demand_mw").isNotNull())
    best = day.groupBy("network_region", "market_date").agg(
        F.min(F.struct("demand_mw", "market_hour", "demand_gross_mw", "interval_start")).alias("_m")
    )
    out = best.select(
        "network_region", "market_date",
        F.col("_m.market_hour").alias("market_hour"),
        F.col("_m.demand_mw").alias("demand_mw"),
        F.col("_m.demand_gross_mw").alias("demand_gross_mw"),
        suppression(F.col("_m.demand_gross_mw"), F.col("_m.demand_mw")).alias("suppression_mw"),
        F.col("_m.interval_start").alias("interval_start"),
    )
    out = out.withColumn("suppression_share", share(F.col("suppression_mw"), F.col("demand_gross_mw")))
    return out


DAILY_MINIMUM_COLUMNS = [
    "network_region", "market_date", "market_hour", "demand_mw", "demand_gross_mw",
    "suppression_mw", "suppression_share",
]


def minimum_demand_top_days(daily_min: DataFrame, top: int = 10) -> DataFrame:
    """Each region's ``top`` lowest daytime-minimum days, ranked (ties by earlier date).

    ``row_number() <= top`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``top`` rows per region.
    """
    w = Window.partitionBy("network_region").orderBy(F.col("demand_mw").asc(), F.col("market_date").asc())
    ranked = daily_min.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "network_region", "rank", "market_date", "market_hour", "demand_mw", "demand_gross_mw",
        "suppression_mw", "suppression_share",
    )


def record_low_demand(daily_min: DataFrame) -> DataFrame:
    """Days whose daytime minimum beat every earlier day of the region (first day included)."""
    w = (
        Window.partitionBy("network_region").orderBy("market_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = daily_min.withColumn("previous_record_mw", F.min("demand_mw").over(w))
    rec = prev.where(F.col("previous_record_mw").isNull() | (F.col("demand_mw") < F.col("previous_record_mw")))
    return rec.select("network_region", "market_date", "market_hour", "demand_mw", "previous_record_mw")


def gold_region_daily(latest_d: DataFrame, latest_p: DataFrame) -> DataFrame:
    """Daily serving summary per region: demand range, mean, peak suppression, rooftop energy."""
    d = latest_d.groupBy("network_region", "market_date").agg(
        F.count("demand_mw").alias("demand_hours"),
        F.min("demand_mw").alias("min_demand_mw"),
        F.max("demand_mw").alias("max_demand_mw"),
        F.avg("demand_mw").alias("mean_demand_mw"),
        F.max(F.col("demand_gross_mw") - F.col("demand_mw")).alias("max_suppression_mw"),
    )
    roof = (
        latest_p.where(F.col("fueltech") == "solar_rooftop")
        .groupBy("network_region", "market_date")
        .agg(F.sum("power_mw").alias("rooftop_mwh"))
    )
    return d.join(roof, ["network_region", "market_date"], "left").select(
        "network_region", "market_date", "demand_hours", "min_demand_mw", "max_demand_mw",
        "mean_demand_mw", "max_suppression_mw", "rooftop_mwh",
    )


def low_demand_hours(latest: DataFrame, fraction: float = 0.6) -> DataFrame:
    """Hours per region and month with demand below ``fraction`` of the region's mean."""
    monthly = latest.withColumn("month", month_start("market_date"))
    thresholds = latest.groupBy("network_region").agg(
        (F.lit(fraction) * F.avg("demand_mw")).alias("threshold_mw")
    )
    j = monthly.join(thresholds, "network_region")
    return j.groupBy("network_region", "month").agg(
        F.count("demand_mw").alias("hours"),
        F.count_if(F.col("demand_mw") < F.col("threshold_mw")).alias("low_hours"),
        F.first("threshold_mw").alias("threshold_mw"),
    )


def evening_ramp(latest: DataFrame, daily_min: DataFrame, hours: tuple[int, int] = EVENING_HOURS) -> DataFrame:
    """Climb from each day's daytime minimum to the evening peak (earliest hour on ties)."""
    lo, hi = hours
    eve = latest.where(F.col("market_hour").between(lo, hi) & F.col("demand_mw").isNotNull())
    peak = eve.groupBy("network_region", "market_date").agg(
        F.max(F.struct(F.col("demand_mw"), (-F.col("market_hour")).alias("neg_hour"))).alias("_p")
    )
    j = daily_min.join(peak, ["network_region", "market_date"], "left")
    return j.select(
        "network_region", "market_date", F.col("demand_mw").alias("min_demand_mw"),
        F.col("_p.demand_mw").alias("evening_peak_mw"),
        (-F.col("_p.neg_hour")).cast("int").alias("peak_hour"),
        (F.col("_p.demand_mw") - F.col("demand_mw")).alias("ramp_mw"),
    )


def approx_demand_percentiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly demand per region, exact count."""
    d = latest.where(F.col("demand_mw").isNotNull())
    out = d.groupBy("network_region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("demand_mw", [0.05, 0.5, 0.95], accuracy).alias("_p"),
    )
    return out.select(
        "network_region", "n",
        F.col("_p")[0].alias("p05_mw"), F.col("_p")[1].alias("p50_mw"), F.col("_p")[2].alias("p95_mw"),
    )
